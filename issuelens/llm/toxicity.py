"""Toxicity by a weighted finite-state grammar over the words of a clause.

A lexicon turns words into symbols: an insult, a threat, the speaker, a target, a
negation, a verb of speech, a pause or the end of a clause. Small transducers
then read the symbols one after another, each the output of the one before:

1. ``NEGATION`` turns insults and threats after a negation into denials.
2. ``REPORT`` turns those after a verb of speech into reports.
3. ``THREAT`` puts out a threat once a clause has a speaker, a threat and a target.
4. ``INSULT`` waits for the end of a clause to tell an insult at a target from
   one at nobody.

They are composed into one transducer, which gives every clause its patterns. A
text's score comes from these patterns, not from single words, and denials and
reports do not count as toxic.

All words but the insults are closed lists, by language. Insults are learned:
stems whose presence separates toxic from clean labelled texts, so inflected
forms are caught. The weights of the patterns are fitted on the same texts. A
pattern that no labelled text has keeps its weight from ``PRIOR``.

Learning uses at most ``fit_rows`` labelled texts, the first by a hash of their
id. Scoring reads every text whole. Null and empty texts get the score of a
text without any pattern. Repeated rows get equal scores. Without labels of
both kinds every score is 0. No rows in, no rows out."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.llm.tables import map_rows, stored

# English, German, French and Spanish words of each symbol.
WORDS = {
    "threat": "kill murder hurt stab shoot punch strangle "
    "töten umbringen bring erschießen verprügeln tuer tue frapper étrangler matar mato golpear",
    # Threats whose verb form already names the speaker.
    "vow": "tuerai frapperai mataré golpearé matarte",
    "speaker": "i we ich wir je nous yo voy vamos",
    "target": "you your he she they him her them du dich dir ihr euch ihn sie tu te toi vous lui usted ti él ella",
    "negation": "not never no don won isn aren nicht kein keine keinen nie ne pas jamais nunca",
    "speech": "said says say called calls wrote claimed sagte sagt nannte schrieb dit disait écrit dijo dice llamó",
    "pause": ",",
    "end": ". ! ? ; : \n",
}
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split(" ")}

WORD = re.compile(r"\w+|[.!?;:\n,]")
PATTERNS = ("insult", "insult at target", "threat at target", "denied", "reported")
#: Weights of patterns with full evidence, before any text is seen.
PRIOR = np.array([4.0, 8.0, 12.0, 0.0, 0.0])
#: The evidence that counts as full: that of about one sure insult.
FULL = 5.0
STEM_LENGTHS = range(4, 9)

#: (state, symbol) to (next state, output). Without an entry the state stays
#: and the symbol is passed on. Every transducer starts in state "".
Transducer = dict[tuple, tuple]

NEGATION: Transducer = {
    ("", "negation"): ("not", "negation"),
    ("not", "insult"): ("not", "denied"),
    ("not", "threat"): ("not", "denied"),
    ("not", "vow"): ("not", "denied"),
    ("not", "pause"): ("", "pause"),
    ("not", "end"): ("", "end"),
}
REPORT: Transducer = {
    ("", "speech"): ("said", "speech"),
    ("said", "insult"): ("said", "reported"),
    ("said", "threat"): ("said", "reported"),
    ("said", "vow"): ("said", "reported"),
    ("said", "end"): ("", "end"),
}


def gather_threat() -> Transducer:
    """States are the parts of a threat that the clause has had so far."""
    parts = {"speaker": "s", "threat": "h", "vow": "hs", "target": "t"}
    arcs: Transducer = {}
    for state in ("", "s", "h", "t", "hs", "st", "ht"):
        for symbol, part in parts.items():
            after = "".join(sorted({*state, *part}))
            # After a whole threat the target may still be insulted.
            arcs[state, symbol] = ("t", "threat at target") if after == "hst" else (after, symbol)
        arcs[state, "end"] = ("", "end")
    return arcs


THREAT = gather_threat()
INSULT: Transducer = {
    ("", "target"): ("target", "target"),
    ("", "threat at target"): ("target", "threat at target"),
    ("", "insult"): ("insult", "held"),
    ("target", "insult"): ("both", "held"),
    ("insult", "target"): ("both", "target"),
    ("insult", "threat at target"): ("both", "threat at target"),
    ("both", "insult"): ("both", "held"),
    ("insult", "insult"): ("insult", "held"),
    ("target", "end"): ("", "end"),
    ("insult", "end"): ("", "insult"),
    ("both", "end"): ("", "insult at target"),
}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with the output of
    ``first``. Its states are pairs, of which only those in reach are built."""
    symbols = {symbol for _, symbol in first} | {symbol for _, symbol in second}
    arcs: Transducer = {}
    open_states, seen = [""], {""}
    while open_states:
        state = open_states.pop()
        a, b = state or ("", "")
        for symbol in symbols:
            next_a, passed = first.get((a, symbol), (a, symbol))
            next_b, output = second.get((b, passed), (b, passed))
            after = (next_a, next_b) if next_a or next_b else ""
            arcs[state, symbol] = (after, output)
            if after not in seen:
                seen.add(after)
                open_states.append(after)
    return arcs


GRAMMAR = reduce(compose, (NEGATION, REPORT, THREAT, INSULT))


@dataclass(frozen=True)
class Grammar:
    """Insult stems with their weights, and the weights of the patterns."""

    stems: dict[str, float]
    weights: tuple[float, ...]
    bias: float


def insult_weight(word: str, stems: dict[str, float]) -> float:
    """The weight of the shortest known stem that the word begins with."""
    for n in STEM_LENGTHS:
        if len(word) < n:
            break
        if word[:n] in stems:
            return stems[word[:n]]
    return stems.get(word, 0.0)


def read_word(word: str, stems: dict[str, float]) -> tuple[str, float] | None:
    """The symbol and the weight of a word, or None if it has no part in any pattern."""
    if word in SYMBOLS:
        return SYMBOLS[word], FULL if SYMBOLS[word] in ("threat", "vow") else 0.0
    weight = insult_weight(word, stems)
    return ("insult", weight) if weight else None


def clause_patterns(text: str, stems: dict[str, float], known: dict[str, tuple | None]) -> np.ndarray:
    """The evidence for each pattern in the clauses of a text. ``known`` holds
    the symbols of words met before."""
    words = WORD.findall(text.lower())
    distinct = set(words)
    for word in distinct:
        if word not in known:
            known[word] = read_word(word, stems)
    found = dict.fromkeys(PATTERNS, 0.0)
    if any(known[w] and known[w][1] for w in distinct):
        state, held = "", 0.0
        for symbol, weight in [*filter(None, map(known.get, words)), ("end", 0.0)]:
            state, output = GRAMMAR[state, symbol]
            if output == "held":
                held += weight
            elif output == "threat at target":
                found[output] += FULL
            elif output in found:
                # The end of a clause puts out the insults held until then.
                found[output] += held if symbol == "end" else weight
            if symbol == "end":
                held = 0.0
    return np.array(list(found.values()))


def learn_stems(labelled: DataFrame, least_texts: int = 4) -> dict[str, float]:
    """Stems found almost only in toxic texts, in ``least_texts`` of them or more,
    with their log odds. Texts of the same set of words count once."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1))
    texts = (
        labelled.select("toxic", words.alias("words"))
        .withColumn("sign", F.xxhash64(F.sort_array("words")))
        .dropDuplicates(["toxic", "sign"])
    )
    stems = F.flatten(
        F.transform("words", lambda w: F.array(*[F.substring(w, 1, n) for n in STEM_LENGTHS]))
    )
    sides = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sides) < 2:
        return {}
    toxic, clean = (F.col(c) for c in ("in_toxic", "in_clean"))
    odds = F.log((toxic + 0.5) / (sides[1] + 1)) - F.log((clean + 0.5) / (sides[0] + 1))
    rows = (
        texts.select("toxic", F.explode(F.array_distinct(stems)).alias("stem"))
        .filter(F.length("stem") >= STEM_LENGTHS[0])
        .groupBy("stem")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
        .filter((toxic >= least_texts) & (toxic >= 20 * clean))
        .select("stem", odds.alias("weight"))
    )
    return {r["stem"]: r["weight"] for r in rows.collect()}


def saturate(found: np.ndarray) -> np.ndarray:
    """A pattern with full evidence counts the same however often it occurs."""
    return np.minimum(found / FULL, 1)


def fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 3000) -> tuple[np.ndarray, float]:
    """Logistic regression that starts from ``PRIOR`` and is drawn to it.
    Denials and reports, whose prior is 0, stay without weight, and no pattern
    makes a text look cleaner."""
    weights, bias = PRIOR.copy(), -4.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - y
        weights -= 4 * (x.T @ error / len(y) + 1e-4 * (weights - PRIOR))
        weights = np.where(PRIOR > 0, np.maximum(weights, 0), 0)
        bias -= 4 * error.mean()
    return weights, float(bias)


def learn_grammar(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> Grammar:
    """Fit stems and weights on the texts of ``labels`` (doc_id, toxic)."""
    few = (
        labels.filter(F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(fit_rows)
    )
    # At most fit_rows ids are broadcast.
    picked = stored(docs.select("doc_id", "text").join(F.broadcast(few), "doc_id"), "toxic-texts")
    stems = learn_stems(picked)
    if not stems:
        return Grammar({}, (0.0,) * len(PATTERNS), -1000.0)

    def rows(texts: Iterator[tuple]) -> Iterator[dict]:
        known: dict[str, tuple] = {}
        for text, toxic in texts:
            found = clause_patterns(text or "", stems, known)
            yield {"found": [saturate(found).tolist()], "toxic": [toxic]}

    patterns = map_rows(picked.select("text", "toxic"), rows, "found array<double>, toxic long").collect()
    weights, bias = fit_weights(
        np.array([r["found"] for r in patterns]), np.array([r["toxic"] for r in patterns])
    )
    return Grammar(stems, tuple(weights), bias)


def score_toxicity(docs: DataFrame, grammar: Grammar, most_held: int = 300_000) -> DataFrame:
    """Per document: doc_id, score from 0 to 1, and its clauses' patterns."""
    weights = np.array(grammar.weights)

    def rows(docs: Iterator[tuple]) -> Iterator[dict]:
        known: dict[str, tuple] = {}
        for doc_id, text in docs:
            if len(known) > most_held:
                known = {}
            found = clause_patterns(text or "", grammar.stems, known)
            score = 1 / (1 + np.exp(-(saturate(found) @ weights + grammar.bias)))
            yield {"doc_id": [doc_id], "score": [float(score)], "patterns": [found.tolist()]}

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        rows,
        "doc_id long, score double, patterns array<double>",
    )
