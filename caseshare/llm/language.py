"""Identifying languages family first, then one language against another.

Linear support vector machines on hashed character runs decide between each two families;
within the winning family others decide between each two languages. Close relatives thus
get classifiers that know only what sets them apart.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseshare.llm.batches import bound_text_batches
from caseshare.llm.words import spacer

# Language families and their languages by ISO 639 code.
FAMILIES = {language: family for family, languages in {
    "germanic": "af da de en fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "greek": "el",
    "albanian": "sq",
    "armenian": "hy",
    "iranian": "ckb fa ku ps tg",
    "indic": "as bn gu hi mr ne or pa sa sd si ur",
    "dravidian": "kn ml ta te",
    "uralic": "et fi hu",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "mongolic": "mn",
    "kartvelian": "ka",
    "basque": "eu",
    "semitic": "am ar he mt",
    "austronesian": "ceb id jv mg ms su tl",
    "bantu": "rw sn st sw xh zu",
    "mainland southeast asian": "km lo my th vi",
    "east asian": "bo ja ko zh",
}.items() for language in languages.split()}
UNLISTED = 8                 # languages of no listed family that share one, in order of their codes
TRAINING_DOCUMENTS = 1_000   # about so many documents of each language are learned from
UNKNOWN = "und"
_WORDS_APART = spacer(r"[\W\d_]+")
_BITS = 15                   # features are hashed to 2 ** _BITS weights
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCALE = 10.0                # brings a text's feature shares near unit length
_PIECE = 1 << 18             # characters of a text hashed at once
_FAMILY_EXAMPLES = 2         # languages' worth of documents that stand for a family


def letters(text: str | None) -> list[str]:
    """The lower-case words of a text; none if it has no letter but, say, fractions or numerals."""
    words = _WORDS_APART((text or "").lower()).split()
    return words if any(c.isalpha() for word in words for c in word) else []


def text_features(text: str, own: int) -> np.ndarray:
    """Hashed runs of 1 to 4 characters that start among the first ``own``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    runs, found = np.zeros(len(codes), np.uint64), []
    for size in range(1, min(4, len(codes)) + 1):
        runs = (runs[:len(codes) - size + 1] + codes[size - 1:] + np.uint64(size)) * _MULTIPLIER
        found.append(runs[:own] >> np.uint64(64 - _BITS))
    return np.concatenate(found).astype(np.int64)


def text_shares(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of words joined by spaces, and their scaled shares.

    Long texts are hashed piece by piece, so that they need little more memory than their words.
    """
    text = f" {' '.join(words)} "
    counts = reduce(np.add, (np.bincount(text_features(text[start:start + _PIECE + 3], _PIECE), minlength=1 << _BITS)
                             for start in range(0, len(text), _PIECE)))
    used = np.flatnonzero(counts > 0)   # several times faster than on the counts themselves
    return used, counts[used] * (_SCALE / counts[used].sum())


def train_svm(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 20, decay: float = 1e-4) -> np.ndarray:
    """Weights, the last one a constant, by subgradient steps on the hinge loss.

    Labels are 1 and -1. The steps shrink with time, and the average of the last half counts.
    """
    weights, total, step = np.zeros((1 << _BITS) + 1), np.zeros((1 << _BITS) + 1), 0
    order = np.random.default_rng(5)
    for turn in range(passes if examples else 0):
        for i in order.permutation(len(examples)):
            step += 1
            features, values, label = examples[i]
            if label * (weights[features] @ values + weights[-1]) < 1:
                rate = 1 / (1 + decay * step * 10)
                weights[features] += rate * label * values
                weights[-1] += 0.1 * rate * label
        weights *= 1 - decay
        if turn >= passes // 2:
            total += weights
    return total / max(passes - passes // 2, 1)


class LanguageModel:
    """The classifiers: between families, and between the languages of each family.

    Languages without a listed family share families of ``UNLISTED``, so that a hundred
    languages need hundreds of classifiers, of 128 KB each, and not thousands.
    """

    def __init__(self, languages: list[str], families: Mapping[str, str]):
        self.members: dict[str, list[str]] = {}
        unlisted = sorted(set(languages) - set(families))
        shared = {language: f"unlisted {i // UNLISTED}" for i, language in enumerate(unlisted)}
        for language in sorted(languages):
            self.members.setdefault(families.get(language) or shared[language], []).append(language)
        self.contests = [("", *pair) for pair in combinations(sorted(self.members), 2)]
        for family in sorted(self.members):
            self.contests += [(family, *pair) for pair in combinations(self.members[family], 2)]
        self.weights = np.zeros(((1 << _BITS) + 1, len(self.contests)), np.float32)   # a row per feature

    def sides(self, language: str) -> list[tuple[int, int, float]]:
        """(contest, label, share of its texts) of the contests in which texts of this language are examples."""
        family = next(f for f, m in self.members.items() if language in m)
        part = min(1.0, _FAMILY_EXAMPLES / len(self.members[family]))
        return [(k, 1 if name == a else -1, 1.0 if level else part) for k, (level, a, b) in enumerate(self.contests)
                if (name := language if level else family) in (a, b) and level in ("", family)]

    def winner(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text, a row of margins, the language that wins its contests, and a score from its closest one."""
        families, scores = self._best("", sorted(self.members), margins)
        languages = families.copy()
        for family, members in self.members.items():
            own = np.flatnonzero(families == family)
            languages[own], inner = self._best(family, members, margins[own])
            scores[own] = np.minimum(scores[own], inner)
        return languages, scores

    def _best(self, level: str, names: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wins = np.zeros((len(names), len(margins)), np.float32)
        closest = np.full(wins.shape, np.inf, np.float32 if len(names) > 1 else np.float64)
        for k, (at, a, b) in enumerate(self.contests):
            if at == level:
                for i, margin in ((names.index(a), margins[:, k]), (names.index(b), -margins[:, k])):
                    wins[i] += (margin > 0) + 1e-3 * np.tanh(margin)
                    closest[i] = np.minimum(closest[i], margin)
        best = wins.argmax(axis=0)
        score = 1 / (1 + np.exp(-2 * np.clip(closest[best, np.arange(len(best))], -15, 15)))
        return np.array(names, object)[best], score.astype(np.float64)


def fit_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS,
                  families: Mapping[str, str] = FAMILIES) -> LanguageModel:
    """Learn from a repeatable sample of about ``documents`` texts of each language.

    ``docs`` has doc_id, text and lang; rows without a language are left out. Each
    contest is trained in a task of its own, on a sample of bounded size.
    """
    bound_text_batches(docs.sparkSession)
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    model = LanguageModel(list(counts), families)
    if not model.contests:
        return model
    spark = docs.sparkSession
    sides = spark.createDataFrame([(lang, *side) for lang in counts for side in model.sides(lang)],
                                  "lang string, contest int, side int, part double")
    rates = F.map_from_arrays(*(F.array(*map(F.lit, x)) for x in
                                (list(counts), [min(1.0, documents / n) for n in counts.values()])))

    @F.pandas_udf("features array<int>, shares array<double>")
    def shares(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_shares(letters(t)) for t in texts], columns=["features", "shares"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        weights = train_svm(list(zip(rows["features"], rows["shares"], rows["side"])))
        return pd.DataFrame({"contest": rows["contest"].iloc[:1], "weights": [weights.astype(np.float32).tobytes()]})

    def chance(*of: str | Column) -> Column:
        return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / (1 << 30)

    sample = known.where(chance(F.lit("language"), "doc_id") < rates[F.col("lang")]).select("doc_id", "lang", shares("text").alias("s"))
    examples = sample.join(F.broadcast(sides), "lang").where(chance("contest", "doc_id") < F.col("part")).select("doc_id", "contest", "side", "s.*")
    for row in examples.groupBy("contest").applyInPandas(learn, "contest int, weights binary").collect():
        model.weights[:, row["contest"]] = np.frombuffer(row["weights"], np.float32)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred and score (0 to 1).

    A text that is null or has no letter, and any text under a model that knows no language,
    gets ``und`` and 0. With one known language every other text gets that one.
    """
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        constant = model.weights[-1]
        names, scores, margins = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), {}
        for i, text in enumerate(texts):
            if model.members and (words := letters(text)):
                features, shares = text_shares(words)
                margins[i] = model.weights[features].T @ shares.astype(np.float32) + constant
        if margins:
            names[[*margins]], scores[[*margins]] = model.winner(np.stack([*margins.values()]))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.select("doc_id", identify("text").alias("l")).select("doc_id", "l.*")
