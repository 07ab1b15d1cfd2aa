"""Secrets in text: known key formats, and strings that look random.

A secret without a telling prefix still differs from a name or a word in how its
characters follow each other. Two Markov models, one of random strings and one
of ordinary identifiers, give every pair of neighbouring characters a
log-likelihood ratio; a long token whose ratios add up to strong evidence is a
secret. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.texts import labelled_sample

#: Name and pattern of each format; for ``assign`` the value is group 2.
FORMATS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
#: An assigned value is a secret from this length on.
VALUE_LENGTH = 12
#: Tokens that the Markov models judge, and the name of what they find.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
RANDOM = "random"
#: Evidence that a token must bring, in nats: odds of a million to one.
EVIDENCE = 13.8
#: Words joined by signs, perhaps with a short number: what names look like.
#: The repeated group is possessive: no word, however long, makes the matcher recurse.
IDENTIFIER = r"(?<![A-Za-z0-9+/_-])[A-Za-z]+(?:[/_-][A-Za-z]+)*+[0-9]{0,2}(?![A-Za-z0-9+/_-])"
#: Documents whose words serve as ordinary identifiers in training.
SAMPLE = 2000
CODES = 128
MASK = "[secret]"

SPANS = "array<struct<start:int,kind:int,end:int,name:string>>"


def labelled_tokens(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(token, random): identifiers from about ``sample`` documents, and as many
    digests written in hexadecimal, base 64 and base 36."""
    some = labelled_sample(docs.select("doc_id", "text").withColumn("_all", F.lit(1)), "_all", sample)
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    drawn = F.array(digest, F.base64(F.unhex(digest)), F.conv(F.substring(digest, 1, 15), 16, 36))
    return some.select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("token"), F.lit(False).alias("random")) \
        .union(some.select(F.explode(drawn), F.lit(True)))


def _codes(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.ascii(c))


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of random against ordinary for each pair of
    ASCII codes, learned from (token, random). Code 0 stands before a token."""
    codes = samples.select("random", F.concat(F.array(F.lit(0)), _codes(F.col("token"))).alias("codes"))
    pairs = codes.select("random", F.explode(F.arrays_zip(
        F.col("codes").alias("a"), F.slice("codes", 2, F.size("codes")).alias("b"))).alias("pair"))
    counted = pairs.where(f"pair.a < {CODES} and pair.b < {CODES} and pair.b > 0") \
        .groupBy("random", "pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n")).collect()
    counts, totals = {}, {}
    for r in counted:
        counts[r["random"], r["a"], r["b"]] = r["n"]
        totals[r["random"], r["a"]] = totals.get((r["random"], r["a"]), 0) + r["n"]

    def log_chance(random: bool, a: int, b: int) -> float:
        return math.log((counts.get((random, a, b), 0) + 0.5) / (totals.get((random, a), 0) + 0.5 * CODES))

    return [log_chance(True, a, b) - log_chance(False, a, b) for a in range(CODES) for b in range(CODES)]


def _evidence(model: list[float], token: Column) -> Column:
    """Sum of the log-likelihood ratios over a token of ASCII characters."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")

    def step(done: Column, code: Column) -> Column:
        return F.struct(code.alias("last"), (done["sum"] + F.get(table, done["last"] * CODES + code)).alias("sum"))

    return F.aggregate(_codes(token), F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")), step, lambda done: done["sum"])


def _running(values: Column, combine: Callable[[Column, Column], Column], neutral: int) -> Column:
    """Each of the integers ``values`` combined with all before it.

    Every step combines a value with the one 1, 2, 4, ... places before it, so
    an array of any size takes as many steps as its size has binary digits.
    """
    def step(done: Column, k: Column) -> Column:
        before = F.concat(F.array_repeat(F.lit(neutral), F.call_function("shiftleft", F.lit(1), k)), done)
        return F.slice(F.zip_with(done, before, combine), 1, F.size(done))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))
    return F.when(F.size(values) > 0, F.aggregate(steps, values, step)).otherwise(values)


def _spans(text: Column, pattern: str, hits: Column, kind: int, name: str) -> Column:
    """The place of each match in code points, from the lengths of the matches
    and of what ``split`` leaves between them."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
    ends = _running(F.zip_with(gaps, hits, lambda gap, hit: F.char_length(gap) + F.char_length(hit)), lambda a, b: a + b, 0)
    found = F.zip_with(ends, hits, lambda end, hit: F.struct(
        (end - F.char_length(hit)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.lit(name).alias("name")))
    return F.when(F.size(hits) > 0, found).otherwise(F.array().cast(SPANS))


def _where(spans: Column, keep: Column) -> Column:
    """The spans whose place in the array ``keep`` is true."""
    pairs = F.arrays_zip(spans.alias("span"), keep.alias("keep"))
    return F.transform(F.filter(pairs, lambda p: p["keep"]), lambda p: p["span"])


def _apart(spans: Column, known: Column) -> Column:
    """For each of the sorted ``spans`` whether it overlaps none of those for which ``known`` holds."""
    far = (1 << 31) - 1
    ends = _running(F.transform(spans, lambda s: F.when(known(s), s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b), 0)
    starts = F.reverse(_running(F.reverse(F.transform(spans, lambda s: F.when(known(s), s["start"]).otherwise(far))), lambda a, b: F.least(a, b), far))
    return F.transform(F.arrays_zip(spans.alias("span"), ends.alias("before"), starts.alias("after")),
                       lambda s: (s["before"] <= s["span"]["start"]) & (s["after"] >= s["span"]["end"]))


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """Add ``known_secrets`` and ``secrets`` to ``docs``: arrays of (start, kind,
    end, name) in code points, the end exclusive, sorted by start and kind.

    ``known_secrets`` holds the matches of ``FORMATS``; ``secrets`` adds tokens
    that ``model`` finds random and that overlap no known one. A null or empty
    text has none. All other columns pass unchanged.
    """
    text = F.coalesce("text", F.lit(""))
    hits = {f"_{name}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for name, pattern in FORMATS.items()}
    found = docs.withColumns(hits | {
        "_values": F.regexp_extract_all(text, F.lit(FORMATS["assign"]), F.lit(2)),
        "_tokens": F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))})
    found = found.withColumn("_telling", F.transform("_tokens", lambda t: _evidence(model, t) > EVIDENCE))
    known = {name: _spans(text, pattern, F.col(f"_{name}"), k, name) for k, (name, pattern) in enumerate(FORMATS.items())}
    known["assign"] = _where(known["assign"], F.transform("_values", lambda v: F.char_length(v) >= VALUE_LENGTH))
    random = F.when(F.exists("_telling", lambda t: t), _where(
        _spans(text, TOKEN, F.col("_tokens"), len(FORMATS), RANDOM), F.col("_telling"))).otherwise(F.array().cast(SPANS))
    found = found.withColumns({"known_secrets": F.array_sort(F.concat(*known.values())), "_random": random})
    found = found.withColumn("_all", F.array_sort(F.concat("known_secrets", "_random")))
    is_known = lambda s: s["kind"] < len(FORMATS)
    fresh = F.zip_with("_all", _apart(F.col("_all"), is_known), lambda s, apart: F.when(is_known(s) | apart, s))
    return found.withColumn("secrets", F.when(F.size("_random") > 0, F.filter(fresh, lambda s: s.isNotNull())).otherwise(F.col("known_secrets"))) \
        .drop(*hits, "_values", "_tokens", "_telling", "_random", "_all")


def described(spans: Column) -> Column:
    """Spans as text: ``name:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``MASK``; overlapping spans give one."""
    reached = _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b), 0)
    # What stays lies between the end of all spans so far and the next start.
    borders = F.arrays_zip(F.concat(F.array(F.lit(0)), reached).alias("start"),
                           F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text))).alias("end"))
    kept = F.filter(borders, lambda b: b["start"] <= b["end"])
    # In an array of one, the characters are split once and not for every border.
    whole = F.transform(F.array(F.split(text, "")), lambda characters: F.array_join(F.transform(
        kept, lambda b: F.array_join(F.slice(characters, b["start"] + 1, b["end"] - b["start"]), "")), MASK))[0]
    return F.when(F.size(spans) > 0, whole).otherwise(text)
