"""Toxic passages by maximum-scoring segments of word log-odds.

Words get log-odds of occurring in toxic against clean documents.  The
Dirichlet prior of a word comes from all words that share its first letters,
so a new inflection of a known insult scores at once.  Every other word costs
a little, which makes each passage dense in insults one maximal segment of
the running sum.  Karlin-Altschul statistics say how surprising a segment is
in a clean text of that length; the evidence of all surprising segments,
against the share of toxic documents, makes the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function

WORD = re.compile(r"[^\W\d_]+")
RESULT = "score double, passages array<struct<start: int, end: int, evidence: double>>"


@dataclass(frozen=True)
class ToxicityRules:
    """Training: at most about ``max_documents`` labelled documents, and ``max_terms`` terms kept.

    A term is a word, or the first ``stem_length`` letters of longer words.
    ``prior_strength`` is the weight of a stem's rate in its words' odds, and
    ``min_z`` the least number of standard errors a term's log-odds are above
    0.  ``word_cost`` is what a word without odds takes from a passage, and
    ``search_share`` the part of a text's words that start a segment of their
    own (the constant K of the segment statistics).
    """

    max_documents: int = 20_000
    max_terms: int = 50_000
    stem_length: int = 5
    prior_strength: float = 2.0
    min_documents: int = 3
    min_z: float = 3.0
    word_cost: float = 0.1
    search_share: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words and stems, the decay of segment scores in clean text, and the prior log-odds."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float
    prior: float
    rules: ToxicityRules


def _term_documents(labelled: DataFrame, stem_length: int) -> DataFrame:
    """Number of toxic and clean documents with each word, summed per Arrow batch before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((word, toxic) for text, toxic in zip(*(c.to_pylist() for c in batch.columns))
                            for word in {w.lower() for w in WORD.findall(text or "")})
            words = [word for word, _ in found]
            toxic = [n * t for (_, t), n in found.items()]
            clean = [n * (1 - t) for (_, t), n in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([w[:stem_length] for w in words], pa.string()),
                 pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], ["word", "stem", "toxic", "clean"])

    counts = labelled.mapInArrow(count, "word string, stem string, toxic long, clean long")
    return counts.groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train_toxicity(labelled: DataFrame, rules: ToxicityRules = ToxicityRules(), text: str = "text",
                   label: str = "toxic") -> ToxicityModel:
    """Learns from ``label`` (1 toxic, 0 clean; other rows are left out).

    Larger training tables are thinned by a hash of the text to about
    ``rules.max_documents`` rows.  Without both kinds of labels the model
    knows no term and scores every text by the prior alone.
    """
    rows = labelled.select(text, F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    share = rules.max_documents / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000))
    sizes = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = math.log((toxic + 0.5) / (clean + 0.5))
    if not toxic or not clean:
        return ToxicityModel({}, {}, 1.0, prior, rules)
    words = _term_documents(rows, rules.stem_length)
    stems = words.groupBy("stem").agg(F.sum("toxic").alias("stem_toxic"), F.sum("clean").alias("stem_clean"))

    def rate(count: str, size: int):
        return F.col(count) / size

    def found(terms: DataFrame, term: str, in_toxic, in_clean) -> list:
        """The terms whose odds are surely above 0, surest first."""
        odds = F.log(in_toxic / toxic) - F.log(in_clean / clean)
        z = odds / F.sqrt(1 / in_toxic + 1 / in_clean)
        return terms.select(term, odds.alias("odds"), z.alias("z"), (in_clean / clean).alias("share")).where(
            (F.col("z") > rules.min_z) & (F.col("odds") > 1)).orderBy(F.desc("z"), term).limit(rules.max_terms).collect()

    weight = rules.prior_strength
    frequent = words.join(stems, "stem").where((F.col("toxic") >= rules.min_documents))
    by_word = found(frequent, "word", F.col("toxic") + 0.5 + weight * rate("stem_toxic", toxic),
                    F.col("clean") + 0.5 + weight * rate("stem_clean", clean))
    by_stem = found(stems.where((F.length("stem") == rules.stem_length) & (F.col("stem_toxic") >= rules.min_documents)),
                    "stem", F.col("stem_toxic") + 0.5, F.col("stem_clean") + 0.5)
    decay = _decay([(r.odds, r.share / 100) for r in by_word], rules.word_cost)
    return ToxicityModel({r.word: r.odds for r in by_word}, {r.stem: r.odds for r in by_stem}, decay, prior, rules)


def _decay(terms: list[tuple[float, float]], word_cost: float) -> float:
    """The rate at which segment scores thin out in clean text.

    It is the positive root x of ``sum(share * exp(x * score)) = 1`` over the
    words of clean text, found by bisection; ``terms`` has scores and shares.
    """
    rest = max(1 - sum(share for _, share in terms), 0.0)

    def mean(x: float) -> float:
        return sum(share * math.exp(min(x * score, 700)) for score, share in terms) + rest * math.exp(-x * word_cost)

    low, high = 0.0, 2.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return max(low, 0.1)


def maximal_segments(hits: list[tuple[int, float]], word_cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, in linear time: (first hit, last hit, score).

    ``hits`` has the word position and score of each word with odds; every
    word between them costs ``word_cost``.  Each open segment remembers the
    nearest earlier one that starts lower, which keeps the search linear.
    """
    segments: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, earlier
    total, at = 0.0, 0
    for k, (position, score) in enumerate(hits):
        total -= word_cost * (position - at)
        first, before = k, total
        total += score
        at = position + 1
        while True:
            j = len(segments) - 1
            while j >= 0 and segments[j][2] >= before:
                j = segments[j][4]
            if j < 0 or segments[j][3] >= total:
                segments.append((first, k, before, total, j))
                break
            first, before = segments[j][0], segments[j][2]
            del segments[j:]
    return [(first, last, after - before) for first, last, before, after, _ in segments]


def _judge(text: str, model: ToxicityModel) -> tuple[float, list[dict]]:
    """Score and toxic passages of a text.

    A repeated word scores at most what the words since its last occurrence
    cost.  So a single word that keeps coming back adds nothing to a segment,
    yet every passage scores at least its distinct words, whatever stands
    before it.
    """
    rules, stem = model.rules, model.rules.stem_length
    words, stems = model.words, model.stems
    found = WORD.findall(text)
    odds = {word: score for word in set(map(str.lower, found))
            if (score := words.get(word) or (stems.get(word[:stem]) if len(word) > stem else None))}
    hits, last = [], {}
    for i, word in enumerate(map(str.lower, found) if odds else ()):
        if word in odds:
            hits.append((i, min(odds[word], rules.word_cost * (i - last[word] - 1)) if word in last else odds[word]))
            last[word] = i
    if not hits:
        return 1 / (1 + math.exp(-model.prior) * (1 + len(found))), []
    noise = math.log(max(rules.search_share * len(found), 1.0))
    segments = [(first, last, model.decay * score - noise) for first, last, score in maximal_segments(
        hits, rules.word_cost)]
    surprising = [s for s in segments if s[2] > 0]
    evidence = sum(s[2] for s in surprising) if surprising else max(s[2] for s in segments)
    spans = [m.span() for m in WORD.finditer(text)] if surprising else []
    passages = [{"start": spans[hits[first][0]][0], "end": spans[hits[last][0]][1], "evidence": value}
                for first, last, value in surprising]
    return 1 / (1 + math.exp(-max(min(model.prior + evidence, 500), -500))), passages


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1) and ``passages``, the toxic ones with their character offsets and evidence.

    Input columns of these names are replaced.  Null and empty texts have no
    passage and score below every text with one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def score(texts: pa.Array) -> pa.Array:
            rows = [_judge(value or "", shared.value) for value in texts.to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
            return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.float64()),
                                               pa.array([r[1] for r in rows], kind)], ["score", "passages"])
        return score

    scored = docs.withColumn("_toxicity", batch_function(make, RESULT)(F.col(text)))
    return scored.withColumns({"score": F.col("_toxicity.score"), "passages": F.col("_toxicity.passages")}).drop("_toxicity")
