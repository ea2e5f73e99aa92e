"""Language of code-switched text by a linear-chain conditional random field over its words.

Every word gets features: itself (lexicon), its beginnings and endings, and its letter pairs and
triples.  Learnt transitions say how readily a text switches language between words.
Forward-backward gives each word's language probabilities, and the language with the largest sum
over a text is the text's.  Long texts are labelled in stretches of 64 words, all of them.

The field learns from word sequences that splice stretches of documents in different languages, so
that it sees switches although documents are only marked as a whole.
"""

from __future__ import annotations

import functools
import random
import zlib

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm import crf
from panelrisk.llm.samples import held_out
from panelrisk.llm.tables import read, set_aside, sized
from panelrisk.session import cut_lineage

#: Words labelled together.
STRETCH = 64
#: Distinct texts of each language that the field learns from, about.
TRAINING_ROWS = 400
#: Buckets that features are hashed to.
BUCKETS = 1 << 15
#: Letters of a word; a longer run, as in scripts without spaces, counts as several words.
LONGEST = 24
#: Words of several texts labelled in one go.
TOGETHER = 50_000
#: Distinct words whose scores a task remembers.
REMEMBERED = 500_000
#: The answer for a text without letters.
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,%d}" % (LONGEST - 1))


@functools.lru_cache(1 << 16)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % (BUCKETS - 1) + 1


def word_features(word: str) -> list[int]:
    """Feature buckets of a word: itself, its ends and all its pairs and triples of letters."""
    edged = f"<{word}>"
    names = [*(f"p{word[:k]}" for k in (1, 2, 3)), *(f"s{word[-k:]}" for k in (1, 2, 3))]
    names += [edged[i : i + k] for k in (2, 3) for i in range(len(edged) - k + 1)]
    # Whole words are mostly new, their parts mostly known.
    return [_bucket.__wrapped__(f"w{word}"), *map(_bucket, names)]


def word_scores(words: list[str], model: crf.Model) -> np.ndarray:
    """Language scores of words, each summed over as many features as it has."""
    features = [word_features(word) for word in words]
    begins = np.cumsum([0, *map(len, features[:-1])])
    return np.add.reduceat(model.weights[[bucket for own in features for bucket in own]], begins)


def spliced(sample: pd.DataFrame, languages: list[str], seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Word features and languages of sequences that switch between documents."""
    rng = random.Random(seed)
    texts = [(languages.index(lang), words) for text, lang in zip(sample["text"], sample["lang"]) if (words := _WORD.findall(text.lower()))]
    features, labels = [], []
    for _ in range(max(400, len(texts)) if texts else 0):
        chain: list[tuple[int, str]] = []
        while len(chain) < STRETCH:
            label, words = rng.choice(texts)
            first = rng.randrange(len(words))
            chain += [(label, word) for word in words[first : first + rng.randint(5, 2 * STRETCH)]]
        features.append([word_features(word) for _, word in chain[:STRETCH]])
        labels.append([label for label, _ in chain[:STRETCH]])
    most = max((len(own) for chain in features for own in chain), default=0)
    filled = [[own + [0] * (most - len(own)) for own in chain] for chain in features]
    return np.array(filled, np.int32), np.array(labels)


def fit(labelled: DataFrame) -> tuple[list[str], crf.Model | None]:
    """Learn from ``labelled`` (text, lang) documents; about as many distinct texts of each language."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", F.xxhash64("text").alias("text_key"), "text")
    keys = cut_lineage(known.select("lang", "text_key").distinct())
    rates = keys.groupBy("lang").agg((TRAINING_ROWS / F.count("*")).alias("rate"))
    draw = F.shiftrightunsigned("text_key", 11) / float(1 << 53)
    drawn = cut_lineage(keys.join(sized(cut_lineage(rates)), "lang").where(draw <= F.col("rate")).select("lang", "text_key"))
    sample = known.join(sized(drawn), ["lang", "text_key"]).groupBy("lang", "text_key").agg(F.first("text").alias("text"))
    sample = sample.select("lang", "text").toPandas().sort_values(["lang", "text"])
    languages = sorted(sample["lang"].unique())
    if len(languages) < 2:
        return languages, None
    features, labels = spliced(sample, languages)
    return languages, crf.fit(features, labels, len(languages), BUCKETS)


def label_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the share of the text's words it stands for) to every row of ``docs``.

    Existing columns of these names are replaced.  Texts that are null or hold no letter get ``und``
    and the score 0.  If ``labelled`` knows one language only, every other text gets it.
    """
    languages, model = fit(labelled)
    remembered: dict[str, int] = {}
    scores: list[np.ndarray] = []

    def emission_rows(words: list[str]) -> list[int]:
        fresh = list({word for word in words if word not in remembered})
        if len(remembered) + len(fresh) > REMEMBERED:
            remembered.clear()
            scores.clear()
            fresh = list(set(words))
        if fresh:
            first = len(remembered)
            remembered.update(zip(fresh, range(first, first + len(fresh))))
            scores.append(word_scores(fresh, model))
            scores[:] = [np.concatenate(scores)]
        return [remembered[word] for word in words]

    def shares(texts: list[list[str]]) -> np.ndarray:
        """Mean label probabilities of several texts, given as words."""
        sizes = np.array([len(words) for words in texts])
        if model is None:
            return np.ones((len(texts), 1))
        rows = np.array(emission_rows([word for words in texts for word in words]))
        # Each text begins a new stretch.
        first = np.cumsum(-(-sizes // STRETCH)) * STRETCH
        begins = np.concatenate([[0], first[:-1]])
        at = np.arange(len(rows)) + np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        filled, real = np.zeros(first[-1], int), np.zeros(first[-1], bool)
        filled[at], real[at] = rows, True
        chance, _ = crf.forward_backward(scores[0][filled].reshape(-1, STRETCH, len(languages)), real.reshape(-1, STRETCH), model.transitions, moves=False)
        chance = chance.reshape(-1, len(languages)) * real[:, None]
        return np.add.reduceat(chance, begins) / sizes[:, None]

    @F.pandas_udf("lang_pred string, score double")
    def told(texts: pd.Series) -> pd.DataFrame:
        names, certain = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        waiting: dict[int, list[str]] = {}
        held = 0
        for i, text in enumerate([*texts, None]):
            words = _WORD.findall(text.lower()) if text and languages else []
            if words:
                waiting[i] = words
                held += len(words)
            if waiting and (held >= TOGETHER or i == len(texts)):
                found = shares(list(waiting.values()))
                names[list(waiting)] = np.array(languages, object)[found.argmax(axis=1)]
                certain[list(waiting)] = np.minimum(found.max(axis=1), 1.0)
                waiting, held = {}, 0
        return pd.DataFrame({"lang_pred": names, "score": certain})

    docs, kept = set_aside(docs.drop("lang_pred", "score"), ["text"])
    return docs.withColumn("told", told("text")).select(*kept, "told.lang_pred", "told.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``, learnt from those that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    found = label_languages(docs, docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
