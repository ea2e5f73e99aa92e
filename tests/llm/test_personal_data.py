import re

from panelrisk.llm import personal_data as P

# All names, numbers and keys below are made up for the tests.


def plain_spans(text):
    """The strict patterns with the regular expressions written out."""
    out = []
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(digits[::-1])) % 10 == 0
            ok = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if ok[kind]:
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], P.BASE_KINDS.index(s[2])))


def test_strict_patterns_equal_plain_expressions():
    import random

    rng = random.Random(3)
    pieces = ["a.b@c.d", "@", "x@y", "_", "+", "4330768677250263", "4111 1111-1111 1111", "1.2.3.4", ".5.6", "256.1.1.1", "+1 (743) 555-3824", "00", " ", "-", "é", "+49 30 1234567", "7", "."]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 9)))
        assert P.base_spans(text) == plain_spans(text), text


def test_trees_select_secrets_and_leave_other_numbers():
    trees, thresholds = P.model()
    kinds = lambda text: [(k, text[a:b]) for a, b, k in P.all_spans(text, trees, thresholds)[1]]
    assert kinds('er the token = "f33e61083db5dbdf4bd2369d2f80176e57f7fda2" enon') == [("secret", "f33e61083db5dbdf4bd2369d2f80176e57f7fda2")]
    assert kinds("thon password=e3b3ed3cc8548923d6 das") == [("secret", "e3b3ed3cc8548923d6")]
    assert kinds("his social security number 521-33-9481 is") == [("number", "521-33-9481")]
    assert kinds("plain words, order 20240131 on page 12") == []


def test_long_secrets_passwords_of_letters_and_national_phone_numbers():
    trees, thresholds = P.model()
    kinds = lambda text: [(k, text[a:b]) for a, b, k in P.all_spans(text, trees, thresholds)[1]]
    token, accounts = "9f8a7b6c5d4e3f2a1b0c" * 30, " ".join(["123456789"] * 5)
    assert kinds(f"access_token={token} end") == [("secret", token)]
    assert kinds("login password=correcthorse now") == [("secret", "correcthorse")]
    assert kinds(f"account {accounts} ok") == [("number", accounts)]
    assert kinds("please call (555) 123-4567 today") == [("number", "(555) 123-4567")]
    assert kinds("tel 030 1234 5678 now") == [("number", "030 1234 5678")]
    assert kinds("password: the one") == []


def test_whole_spelt_addresses_and_accounts():
    trees, thresholds = P.model()
    hidden = lambda text: P.redact(text, P.all_spans(text, trees, thresholds)[1])
    assert hidden("write to john.smith at example dot com today") == "write to <spelt> today"
    assert hidden("mail jo dot smith at example dot co dot uk, thanks") == "mail <spelt>, thanks"
    assert hidden("contact jane [at] example.org now") == "contact <spelt> now"
    assert hidden(f"contact {'jo' * 30} (at) {'long' * 20} (dot) net now") == "contact <spelt> now"
    assert hidden("please pay to DE89 3704 0044 0532 0130 00 soon") == "please pay to <number> soon"
    assert hidden("the iban GB82 WEST 1234 5698 7654 32 is ours") == "the iban <number> is ours"
    plain = "We looked at the dot on the map. Meet us at noon, at example street 12."
    assert hidden(plain) == plain


def test_some_threshold_is_calibrated():
    assert max(P.model()[1].values()) > 0


def test_long_texts_take_linear_time():
    trees, thresholds = P.model()
    for piece in ("a", "@", "a@", "1", "+1", "1.", "12 ", "x1_", "token=", "token: ", "a dot ", "a at ", "a at b dot ", "A1 ", "DE12 "):
        P.all_spans(piece * 100_000, trees, thresholds)


def test_rows(spark):
    rows = [(1, None), (2, ""), (None, "é mail me@example.org"), (4, "same 10.0.0.1"), (4, "same 10.0.0.1")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, personal_data string")
    found = P.find_personal_data(docs).select("doc_id", "personal_data.*").collect()
    assert [r.spans for r in found] == ["", "", "email:7:21", "ip:5:13", "ip:5:13"]
    assert [r.text for r in P.redact_personal_data(docs).collect()] == [None, "", "é mail <email>", "same <ip>", "same <ip>"]
    assert P.find_personal_data(docs.limit(0)).count() == 0
