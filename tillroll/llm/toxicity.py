"""Toxicity of texts by a weighted finite-state grammar of insults, threats, targets, negation and reported speech."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled rows that a fit reads, about: more labels than this are sampled by a hash of doc_id.
FIT_ROWS = 20_000
#: Least log-likelihood ratio of a pattern; chance alone reaches it once in about a million patterns.
EVIDENCE = 24
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Lengths of word beginnings that count as patterns, so that unseen endings of an insult match too.
STEMS = (4, 5, 6, 7)

# Words of the other parts of the grammar, in English, German, French and Spanish.
THREATS = {"kill", "hurt", "beat", "destroy", "shoot", "stab", "burn", "töten", "tuer", "matar"}
TARGETS = {"you", "your", "he", "she", "they", "him", "her", "them", "du", "dich", "ihr", "tu", "toi", "vous", "te", "usted"}
NEGATIONS = {"not", "never", "isn", "aren", "nicht", "kein", "keine", "jamais", "nunca"}
REPORTS = {"said", "says", "called", "wrote", "quoted", "allegedly", "sagte", "nannte", "appelé", "llamó"}

_WORDS = re.compile(r"[^\W\d_]+")
_CLAUSES = re.compile(r"[.!?;:\n]+(?=\s|$)")


@dataclass(frozen=True)
class Grammar:
    """Weights (log odds) of insults, by whole word and by beginning, and what the other parts add or take."""

    words: dict[str, float]
    stems: dict[str, float]
    prior: float
    threat: float = 4.0
    target: float = 0.5
    negated: float = 0.5
    reported: float = 0.7

    @cached_property
    def heads(self) -> set[str]:
        """The first letters of all stems: a word that begins otherwise matches none."""
        return {stem[: STEMS[0]] for stem in self.stems}

    def insult(self, word: str) -> tuple[str, float]:
        """The pattern that a word matches as an insult (itself, else its longest known beginning) and its weight."""
        if word in self.words:
            return word, self.words[word]
        if word[: STEMS[0]] in self.heads:
            for n in reversed(STEMS):
                if word[:n] in self.stems:
                    return word[:n] + "*", self.stems[word[:n]]
        return "", 0.0

    def clause(self, words: list[str]) -> dict[str, float]:
        """What one clause matches, with weights.

        The automaton reads word by word.  Its state holds whether reported speech has
        begun, how long a negation still reaches, whether a target was named, and an open threat, which
        counts only if its target stands in the same clause.
        """
        found: dict[str, float] = {}
        reported, negation, target, threat = 1.0, 0, False, 0.0
        for word in words:
            factor = reported * (self.negated if negation else 1.0)
            negation = max(0, negation - 1)
            if word in NEGATIONS:
                negation = 2
            elif word in REPORTS:
                reported = self.reported
            elif word in TARGETS:
                target = True
            elif word in THREATS:
                threat = max(threat, self.threat * factor)
            else:
                pattern, weight = self.insult(word)
                if weight:
                    found[pattern] = max(found.get(pattern, 0.0), factor * (weight + self.target * target))
        if threat and target:
            found["threat"] = threat
        return found

    def weigh(self, text: str) -> float:
        """The weight of all clauses: each pattern counts once, in the clause where it weighs most."""
        text = text.lower()
        heads, stem = self.heads, STEMS[0]
        known = {w for w in set(_WORDS.findall(text)) if w in self.words or w[:stem] in heads or w in THREATS}
        best: dict[str, float] = {}
        if known:
            for clause in _CLAUSES.split(text):
                words = _WORDS.findall(clause)
                if not known.isdisjoint(words):
                    for pattern, weight in self.clause(words).items():
                        best[pattern] = max(best.get(pattern, 0.0), weight)
        return sum(best.values())

    def score(self, text: str) -> float:
        """How likely the text is toxic, from 0 to 1; THRESHOLD separates the classes best."""
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, self.prior + self.weigh(text)))))


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pattern, bad, good): in how many toxic and other texts of this task each word and word beginning stands."""
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())

    def rows() -> pa.RecordBatch:
        patterns = list(counts[0] | counts[1])
        good, bad = (pa.array([c[p] for p in patterns], type=pa.int64()) for c in counts)
        return pa.RecordBatch.from_arrays([pa.array(patterns, type=pa.string()), bad, good], names=["pattern", "bad", "good"])

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            words = set(_WORDS.findall(text.as_py().lower()))
            counts[toxic].update(words)
            for n in STEMS:
                counts[toxic].update({w[:n] + "*" for w in words if len(w) > n})
            if len(counts[0]) + len(counts[1]) > 150_000:
                yield rows()
                counts = (Counter(), Counter())
    yield rows()


def fit_grammar(documents: DataFrame, labels: DataFrame) -> Grammar:
    """The grammar learned from documents (doc_id, text) with labels (doc_id, toxic 0/1).

    At most about FIT_ROWS labels take part; they are few enough to be sent to every task, so no text is shuffled.

    A pattern is a word or a word's beginning; its weight is the log of how much more often toxic texts
    hold it than others, with half a text added to each count.  Only patterns whose excess in toxic texts is beyond
    chance (log-likelihood ratio of at least EVIDENCE) take part.
    Rows without text or label are ignored; without toxic rows no word is an insult.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = labels.count()
    if n > FIT_ROWS:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < FIT_ROWS * 1_000_000_000 // n)
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    size = rows.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    if not size["bad"]:
        return Grammar({}, {}, prior=-5.0)
    counted = rows.select("text", "toxic").mapInArrow(_count_patterns, "pattern string, bad long, good long")
    counted = counted.groupBy("pattern").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad > 2")
    odds = F.log((F.col("bad") + 0.5) / (size["bad"] + 1)) - F.log((F.col("good") + 0.5) / (size["good"] + 1))
    share = size["bad"] / (size["bad"] + size["good"])
    held = F.col("bad") + F.col("good")
    excess = 2 * (F.col("bad") * F.log(F.col("bad") / (held * share)))
    excess += 2 * F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (held * max(1 - share, 1e-9)))).otherwise(0.0)
    chosen = counted.withColumns({"weight": odds, "evidence": excess}).where(f"weight >= 1.5 and evidence >= {EVIDENCE}")
    # Few, as each needs evidence from the bounded number of labelled texts.
    weights = {row["pattern"]: row["weight"] for row in chosen.collect()}
    words = {p: w for p, w in weights.items() if not p.endswith("*")}
    grammar = Grammar(words, {p[:-1]: w for p, w in weights.items() if p.endswith("*")}, prior=0.0)
    return replace(grammar, prior=math.log(THRESHOLD / (1 - THRESHOLD)) - _best_cut(rows, grammar))


def _best_cut(rows: DataFrame, grammar: Grammar) -> float:
    """The weight above which calling a text toxic gives the best F1 on the rows, found on a histogram of weights."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = [math.floor(4 * grammar.weigh(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(steps, type=pa.int32()), batch.column("toxic")], names=["step", "toxic"])

    counts = rows.select("text", "toxic").mapInArrow(weigh, "step int, toxic int").groupBy("step").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")
    )
    histogram = sorted(counts.collect(), reverse=True)
    total = sum(row["bad"] for row in histogram)
    best, cut, bad, n = 0.0, 0.25, 0, 0
    for row in histogram:
        bad, n = bad + row["bad"], n + row["n"]
        if row["step"] > 0 and (f1 := 2 * bad / (n + total)) > best:
            best, cut = f1, row["step"] / 4
    return cut


def score_toxicity(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """All columns of the documents and `toxicity` from 0 to 1; null and empty texts get the score of no evidence.

    A column of that name is replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [grammar.score(text.as_py() or "") for text in batch.column("text")]
            yield batch.append_column("toxicity", pa.array(scores, type=pa.float64()))

    documents = documents.drop("toxicity")
    schema = StructType([*documents.schema.fields, StructField("toxicity", DoubleType())])
    return documents.mapInArrow(score, schema)
