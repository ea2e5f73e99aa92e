"""Personal data in text: strict patterns, and further spans chosen by boosted trees.

E-mail addresses, IP addresses, card numbers and international phone numbers follow strict patterns
and are always reported.  Other personal data has no fixed form: access keys and passwords
(``secret``), identity, account and national phone numbers (``number``), addresses spelt out to hide them
(``spelt``).  For these, generous generators propose spans, which may overlap.  Gradient-boosted trees
judge each by its format and by the words before it, and a threshold per kind, calibrated for
precision on examples kept apart, selects the spans to report.

The trees learn from invented examples (``examples``), since no corpus marks personal data.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.boosting import fit_trees, predict_odds
from panelrisk.llm.tables import read

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNT_KINDS = ("secret", "number", "spelt")
#: Precision that a kind's threshold reaches on examples kept apart.
PRECISION = 0.98
#: Characters before a span that count as its context.
CONTEXT = 32

Span = tuple[int, int, str]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]++")
_TOKEN = re.compile(r"[A-Za-z0-9_+/=]*+")
_GROUPS = re.compile(r"(?:\)?[ ./-]?[0-9]++)*+")
_ASSIGNED = re.compile(r"[=:]")
_SECRET_NAME = re.compile(r"(?:passwords?|passwd|passphrase|pwd|secret|token|credentials?|(?:api|access|private|secret).?key)[\"']?\s*$", re.I)
_SECRET_VALUE = re.compile(r"[ \t]*[\"']?([^\s\"'<>]*[^\s\"'<>.,;:!?)\]}])")
_AT, _DOT, _NAME = r"(?: at | ?[\[(]at[\])] ?)", r"(?: dot | ?[\[(]dot[\])] ?|\.)", r"[a-z0-9_%+-]++"
#: A name with all its parts and, if there is one, the host after it; a name without a host is passed over as a whole.
_SPELT = re.compile(rf"{_NAME}(?:{_DOT}{_NAME})*+({_AT}{_NAME}(?:{_DOT}{_NAME})++)?+", re.I)
_SPELT_SIGN = re.compile(r" dot |[\[(](?:dot|at)[\])]", re.I)
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_TOKEN_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_+/="

#: Words before a span that speak for or against it, a feature for each group.
_CUES = [
    re.compile(words, re.I)
    for words in (
        r"password|passwd|pwd|secret|token|api.?key|access.?key|credential|auth",
        r"ssn|social security|passport|identity|licen[cs]e n|tax id|national id|\bid\b|account|iban|member",
        r"call|phone|tel\b|mobile|fax|contact|reach|write|mail",
        r"version|order|invoice|isbn|page|chapter|item|build|commit|hash|checksum|sha|md5|part|model|total|price|year|figure|table|looked|was|room",
    )
]


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _account_checks(value: str) -> bool:
    """Whether the check digits of an international account number (IBAN) are right."""
    plain = value.replace(" ", "")
    return bool(_IBAN.fullmatch(value)) and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns (start, end, kind), in order; leftmost and non-overlapping within a kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, domain.end(), "email"))
            free = domain.end()
        at = text.find("@", free)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), m.end(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), "card"))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def candidates(text: str) -> Iterator[Span]:
    """Generous proposals for the learnt kinds; they may overlap each other."""
    named, named_end = {}, 0
    for m in _ASSIGNED.finditer(text):
        if m.start() >= named_end and _SECRET_NAME.search(text, max(0, m.start() - CONTEXT), m.start()) and (value := _SECRET_VALUE.match(text, m.end())) and len(value[1]) >= 4:
            named[value.start(1)] = named_end = value.end(1)
            yield *value.span(1), "secret"
    token_end = group_end = 0
    for m in _DIGIT.finditer(text):
        if m.start() >= token_end:
            before = text[token_end : m.start()]
            start = m.start() - len(before) + len(before.rstrip(_TOKEN_CHARACTERS))
            token_end = _TOKEN.match(text, m.start()).end()
            token = text[start:token_end]
            start += token.find("=") + 1 if 0 <= token.find("=") < len(token) - 8 else 0
            if token_end - start >= 10 and named.get(start, 0) < token_end:
                yield start, token_end, "secret"
        if m.start() >= group_end and (account := _IBAN.match(text, max(0, m.start() - 2))) and account.end() > m.start():
            group_end = account.end()
            yield *account.span(), "number"
        elif m.start() >= group_end:
            group_end = _GROUPS.match(text, m.start()).end()
            start = m.start() - (text[m.start() - 1 : m.start()] == "(" and ")" in text[m.start() : group_end])
            if group_end - start >= 7:
                yield start, group_end, "number"
    if _SPELT_SIGN.search(text):
        for m in _SPELT.finditer(text):
            if m[1] and _SPELT_SIGN.search(m[0]):
                yield m.start(), m.end(), "spelt"


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    start, end, kind = span
    value, before = text[start:end], text[max(0, start - CONTEXT) : start]
    count = lambda test: sum(map(test, value))
    groups = [len(g) for g in re.split(r"[^0-9]+", value) if g]
    return [
        LEARNT_KINDS.index(kind),
        len(value),
        count(str.isdigit) / len(value),
        count(str.isupper) / len(value),
        count(str.islower) / len(value),
        len(set(value)) / len(value),
        len(groups),
        max(groups, default=0),
        value.count("-") + value.count(" "),
        value.count(".") + value.count("/"),
        value.count("[") + value.count("("),
        float(before.rstrip()[-1:] in ("=", ":", '"', "'")),
        float(before[-1:] in ("=", '"', "'")),
        float(_account_checks(value)),
        *(float(bool(cue.search(before))) for cue in _CUES),
    ]


def examples(seed: int = 7, n: int = 4800) -> list[tuple[str, Span, int]]:
    """Invented sentences with one candidate each and whether it is personal data (1) or not (0)."""
    rng = random.Random(seed)
    pick = lambda letters, k: "".join(rng.choice(letters) for _ in range(k))
    digits, hexes, upper = "0123456789", "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    number = lambda shape: "".join(pick(digits, int(c)) if c.isdigit() else c for c in shape)

    def account() -> str:
        rest = pick(upper[:26], rng.choice([0, 4])) + pick(digits, rng.choice([12, 14, 18]))
        country = pick(upper[:26], 2)
        check = 98 - int("".join(str(int(c, 36)) for c in rest + country + "00")) % 97
        plain = f"{country}{check:02}{rest}"
        return rng.choice([plain, " ".join(plain[k : k + 4] for k in range(0, len(plain), 4))])

    makers = {
        ("secret", 1): lambda: rng.choice(
            [f'token = "{pick(hexes, 40)}"', f"password={pick(hexes, 18)}", "AKIA" + pick(upper, 16), f"api_key: {pick(hexes + upper, rng.randint(16, 48))}", f"secret {pick(hexes + 'XYZ', 24)}"]
            + [f"{name}{pick(letters, rng.randint(8, 24))}" for name in ("password=", "password: ", 'token: "', "secret=") for letters in ("abcdefghijklmnopqrstuvwxyz", upper[:26] + "abcdefghijklmnopqrstuvwxyz!$%")]
            + [f"{name}{pick(hexes + upper, rng.randint(200, 2000))}" for name in ("token: ", "access_token=")]
        ),
        ("secret", 0): lambda: rng.choice(
            [f"commit {pick(hexes, 40)}", f"model {pick('abcdefgh', 9)}{pick(digits, 2)}", f"sha256 {pick(hexes, 64)}", f"order {pick(digits, 12)}", f"page_{pick('abcdef', 6)}_{pick(digits, 3)}"]
            + [f"{name}: {pick('aeioulnrst', rng.randint(4, 7))}" for name in ("password", "token", "secret")] + [f"image/png;base64,{pick(hexes + upper, rng.randint(200, 2000))}"]
        ),
        ("number", 1): lambda: rng.choice(
            [
                rng.choice(["ssn ", "social security number ", "passport ", "account ", "tax id "]) + number(rng.choice(["3-2-4", "9", "3 3 3", "4 4 4", "2-7", "9 9 9 9 9", "4 4 4 4 4 4 4 4 4"])),
                rng.choice(["call ", "phone ", "tel ", "phone: ", "mobile ", "fax "]) + rng.choice(["", "0"]) + number(rng.choice(["3-3-4", "3 3 4", "3.3.4", "2 4 4", "3 7", "3/7", "9"])),
                rng.choice(["call ", "phone ", "", "or "]) + number(rng.choice(["(3) 3-4", "(3)3-4", "(3) 3 4", "(4) 6"])),
                rng.choice(["iban ", "pay to ", "account ", ""]) + account(),
                # Without a telling word before it, a number may be anything.
                rng.choice(["", "or ", "and "]) + number(rng.choice(["3-3-4", "3-2-4", "9"])),
            ]
        ),
        ("number", 0): lambda: rng.choice(["on ", "order ", "isbn ", "version ", "total ", "from ", "", "or ", "and "]) + number(rng.choice(["4-2-2", "2.2.4", "9", "3-1-4-4", "3-3-4", "8", "4 4 4", "2/2/4", "1 1 2 2 1 1 2 2 1 1 2 2 1 1 2 2 1 1 2", "4 4 4 4 4 4 4 4 4"])),
        ("spelt", 1): lambda: rng.choice(["write to ", "contact ", "mail "]) + rng.choice(["{} at {} dot {}", "{} [at] {} [dot] {}", "{}(at){}(dot){}", "{} [at] {}.{}"]).format(
            pick("abcdefgh", rng.randint(3, 9)) + rng.choice(["", ".", " dot ", "_"]) + pick("abcdefgh", 5), pick("mnopqrst", rng.randint(3, 50)), rng.choice(["com", "org", "net", "co dot uk"])
        ),
        ("spelt", 0): lambda: "looked " + f"{pick('abcdefgh', 5)} at {rng.choice(['the', 'a', 'every'])} dot {rng.choice(['on', 'in', 'that'])}",
    }
    made = []
    while len(made) < n:
        (kind, personal), make = rng.choice(list(makers.items()))
        text = f"{pick('aeioulnrst', 7)} {pick('aeioulnrst', 4)} {make()} {pick('aeioulnrst', 5)}"
        made += [(text, span, personal) for span in list(candidates(text)) if span[2] == kind][:1]
    return made


@functools.cache
def model() -> tuple[np.ndarray, dict[str, float]]:
    """Trees and the log-odds from which each learnt kind is reported."""
    made = examples()
    x, y = np.array([features(text, span) for text, span, _ in made]), np.array([personal for *_, personal in made])
    kept = len(made) * 2 // 3
    trees = fit_trees(x[:kept], y[:kept])
    odds, thresholds = predict_odds(trees, x[kept:]), {}
    for k, kind in enumerate(LEARNT_KINDS):
        own = x[kept:, 0] == k
        order = np.argsort(-odds[own])
        precise = np.cumsum(y[kept:][own][order]) >= PRECISION * np.arange(1, len(order) + 1)
        thresholds[kind] = max(0.0, float(odds[own][order][np.flatnonzero(precise)[-1]])) if precise.any() else np.inf
    return trees, thresholds


def learnt_spans(text: str, taken: list[Span], trees: np.ndarray, thresholds: dict[str, float]) -> list[Span]:
    """Selected candidates that overlap neither ``taken`` nor a better candidate."""
    proposed = list(candidates(text))
    if not proposed:
        return []
    odds = predict_odds(trees, np.array([features(text, span) for span in proposed]))
    good = sorted((-o, span) for o, span in zip(odds, proposed) if o >= thresholds[span[2]])
    ends = {}
    used = np.zeros(len(text) + 1, bool) if good else None
    for start, end, _ in taken if good else ():
        used[start:end] = True
    for _, (start, end, kind) in good:
        if not used[start:end].any():
            used[start:end] = True
            ends[start] = (start, end, kind)
    return [ends[start] for start in sorted(ends)]


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, end, kind in sorted(spans):
        if end > at:
            parts += [text[at : max(at, start)], f"<{kind}>"]
            at = end
    return "".join(parts) + text[at:]


def all_spans(text: str, trees: np.ndarray, thresholds: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """The spans of the strict patterns, and these with the selected candidates, both in order."""
    base = base_spans(text)
    order = (*BASE_KINDS, *LEARNT_KINDS)
    return base, sorted(base + learnt_spans(text, base, trees, thresholds), key=lambda s: (s[0], order.index(s[2])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the column ``personal_data`` to every row of ``docs`` (text, ...); an existing one is replaced.

    It holds the counts of the strict patterns (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), their
    spans joined as kind:start:end (``base``) and all spans likewise (``spans``).  Offsets count
    characters (code points), ends exclusive.  Null and empty texts have no spans.
    """
    trees, thresholds = model()
    told = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    @F.pandas_udf(", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = all_spans(text or "", trees, thresholds)
            rows.append((*(sum(s[2] == kind for s in base) for kind in BASE_KINDS), told(base), told(spans)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in BASE_KINDS), "base", "spans"])

    return docs.withColumn("personal_data", found("text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in angle brackets; null texts stay null."""
    trees, thresholds = model()

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([text and redact(text, all_spans(text, trees, thresholds)[1]) for text in texts], dtype=object)

    return docs.withColumn("text", redacted("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``, with a digest of the strict patterns' spans."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    counts = [f"personal_data.n_{kind}" for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2("personal_data.base", 256).alias("base_sha256"), "personal_data.spans")
