"""Language identification in two steps: the family first, then the language within it.

Texts become counts of hashed three-letter runs. Linear support vector machines, one
for each pair, vote on the family; others, trained only on one family's languages,
tell these closely related languages apart.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.text import map_texts
from ledgerspark.session import ensure_checkpoint_dir

# Language codes by family; any other code is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "ug", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FAMILY_OF = {code: name for name, codes in FAMILIES.items() for code in codes}
FEATURES = 4096
# Expected number of training documents for each language.
SAMPLE = 500
CHUNK = 1 << 20


@cache
def letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def profile(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed three-letter runs of the whole text; none without a letter.

    Case is ignored and anything between letters counts as one space.
    """
    counts = np.zeros(FEATURES)
    for i in range(0, len(text or ""), CHUNK):
        codes = np.frombuffer(f" {text[i:i + CHUNK]} ".lower().encode("utf-32-le"), np.uint32)
        letter = letters()[codes]
        if letter.any():
            keep = letter | np.r_[True, letter[:-1]]
            c = np.where(letter, codes, 32)[keep].astype(np.uint32)
            runs = (c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ c[2:] * np.uint32(0xC2B2AE3D))
            counts += np.bincount((runs * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=FEATURES)
    total = counts.sum()
    # The square root damps frequent runs and makes this a unit vector.
    return np.sqrt(counts / total) if total else None


def family(code: str) -> str:
    return FAMILY_OF.get(code, code)


class Machines:
    """Pairwise linear machines over named classes, and the winner of their votes."""

    def __init__(self, classes: list[str], fit):
        self.classes = sorted(classes)
        self.pairs = list(combinations(range(len(self.classes)), 2))
        fitted = [fit(self.classes[i], self.classes[j]) for i, j in self.pairs]
        self.weights = np.array([w for w, _ in fitted]).reshape(len(fitted), FEATURES)
        self.bias = np.array([b for _, b in fitted])

    def vote(self, found: np.ndarray) -> tuple[str, float]:
        """The class with the most wins, ties to the larger total margin, and its least certain win as a probability."""
        margins = self.weights @ found + self.bias
        wins, total, least = (np.zeros(len(self.classes)) for _ in range(3))
        least += np.inf
        for (i, j), m in zip(self.pairs, margins):
            wins[j if m > 0 else i] += 1
            total[[i, j]] += -m, m
            least[i], least[j] = min(least[i], -m), min(least[j], m)
        best = max(range(len(self.classes)), key=lambda k: (wins[k], total[k]))
        return self.classes[best], float(1 / (1 + np.exp(-3 * least[best])))


def train(labelled: DataFrame, sample: int = SAMPLE) -> tuple[Machines, dict[str, Machines]] | None:
    """Fit on ``text, lang, key``, using about ``sample`` documents for each language, chosen by a hash of ``key``."""
    ensure_checkpoint_dir(labelled.sparkSession)
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = dict(known.groupBy("lang").count().collect())
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)))[F.col("lang")]
    chosen = known.filter(F.pmod(F.xxhash64(F.lit("train"), "key"), F.lit(1_000_000)) < 1_000_000 * share)

    def start():
        return lambda texts: {"found": [None if (p := profile(t)) is None else p.tolist() for t in texts]}

    rows = (map_texts(chosen, ["lang"], start, {"found": "array<double>"}).filter("found is not null")
            .select("lang", array_to_vector("found").alias("features")).checkpoint())
    codes = [r[0] for r in rows.select("lang").distinct().collect()]
    if not codes:
        return None

    def fit(column, data: DataFrame):
        def one(negative: str, positive: str) -> tuple[np.ndarray, float]:
            pair = data.filter(column.isin(negative, positive)).withColumn("label", (column == positive).cast("double"))
            model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
            return model.coefficients.toArray(), model.intercept

        return one

    of_family = F.coalesce(F.create_map(*(F.lit(x) for c in codes for x in (c, family(c))))[F.col("lang")], F.col("lang"))
    named = rows.withColumn("family", of_family)
    groups = {f: [c for c in codes if family(c) == f] for f in map(family, codes)}
    return (Machines(list(groups), fit(F.col("family"), named)),
            {f: Machines(members, fit(F.col("lang"), named)) for f, members in groups.items()})


def identify(docs: DataFrame, model: tuple[Machines, dict[str, Machines]] | None, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``lang_pred`` and ``score`` (0 to 1) for every row, judged by its whole text alone.

    A null text, one without a letter, or a model without languages gives ``und`` and 0.
    """

    def start():
        def of(texts: list) -> dict:
            out = []
            for text in texts:
                found = profile(text) if model else None
                if found is None:
                    out.append(("und", 0.0))
                    continue
                group, sure = model[0].vote(found)
                code, surer = model[1][group].vote(found)
                out.append((code, sure * surer))
            return {"lang_pred": [x[0] for x in out], "score": [x[1] for x in out]}

        return of

    return map_texts(docs, keep, start, {"lang_pred": "string", "score": "double"})
