"""Find secrets in text: fixed patterns, and character Markov models for strings that look random.

Everything here is DataFrame expressions. Three patterns give the base findings: a value assigned
to a word such as `token`, an access key id, and a long hexadecimal number. Two first-order Markov
models of characters then judge the other long runs of letters, digits or both: one model of random
strings, trained on the values that the patterns found, and one of ordinary identifiers, trained
on words of a bounded sample of documents. A run is reported when the sum of the log-likelihood
ratios of its character pairs favours randomness by `EVIDENCE`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeshare.llm.common import staged

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Whole runs only, which is what the shorter patterns AKIA[A-Z0-9]+ and [0-9a-f]+ give once short matches are dropped.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Runs of 20 or more characters, whether or not they hold digits: what the Markov models judge.
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Samples of words, identifiers and paths. Shorter than the runs above, which must not vouch for themselves.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])/?+[A-Za-z][A-Za-z/_-]{7,17}+(?![A-Za-z0-9+/_=-])"
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": RUN}
BASE = ("assign", "access", "hex")
SHORTEST_VALUE = 6
#: Documents whose words may serve as samples of ordinary identifiers.
SAMPLE_DOCUMENTS = 20_000
EVIDENCE = 10.0
#: Observations that the prior of each character counts for.
PRIOR = 50.0
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/_=-.")
MARK = "[secret]"


def hits_and_gaps(text: Column, pattern: str) -> tuple[Column, Column]:
    """The matches of a pattern and the lengths of the stretches around them."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return hits, F.when(F.regexp_like(text, F.lit(pattern)), F.transform(F.split(text, pattern, -1), F.length))


def scanned(documents: DataFrame) -> DataFrame:
    """One pass over the texts: matches of each kind, and sample words; a row id for each row."""
    share = SAMPLE_DOCUMENTS / max(1, documents.count())
    sampled = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1_000_000, int(share * 1_000_000))
    columns = [F.monotonically_increasing_id().alias("row"), "doc_id"]
    for kind, pattern in KINDS.items():
        hits, gaps = hits_and_gaps(F.col("text"), pattern)
        columns += [hits.alias(kind), gaps.alias(f"{kind}_gaps")]
    words = F.when(sampled, F.array_distinct(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))))
    return staged(documents.select("doc_id", "text").select(*columns, words.alias("ordinary")), "secret-matches")


def located(scan: DataFrame, kind: str) -> DataFrame:
    """Matches of a kind with their positions in code points: row, kind, start, end, value."""
    pairs = F.arrays_zip(F.col(kind).alias("hit"), F.col(f"{kind}_gaps").alias("gap"))
    each = scan.where(F.size(kind) > 0).select("row", F.posexplode(pairs).alias("at", "m")).where("m.hit is not null")
    so_far = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.length("m.hit")).over(so_far)
    value = F.regexp_extract("m.hit", ASSIGN, 2) if kind == "assign" else F.col("m.hit")
    found = each.select("row", F.lit(kind).alias("kind"), (end - F.length("m.hit")).alias("start"), end.alias("end"), value.alias("value"))
    return found.where(F.length("value") >= SHORTEST_VALUE) if kind == "assign" else found


def pair_counts(values: DataFrame) -> np.ndarray:
    """Counts of neighbouring characters in a column `value`; at most 128 x 128 rows reach the driver."""
    letters = F.split("value", "")
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.ascii(F.element_at(F.col("letters"), i)) * 128 + F.ascii(F.element_at(F.col("letters"), i + 1)))
    counted = values.where(F.length("value") > 1).withColumn("letters", letters).select(F.explode(pairs).alias("pair")).groupBy("pair").count()
    counts = np.zeros(128 * 128)
    for pair, n in counted.collect():
        counts[pair] = n
    return counts.reshape(128, 128)


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each pair of characters, random strings over ordinary identifiers.

    Half of the random model is uniform, so that random strings of any alphabet fit it, also where
    the samples hold hexadecimal digits alone or none. The prior of the ordinary model keeps to a
    class of characters (lower case, upper case, digits, signs) four times in five.
    """
    codes = [[ord(c) for c in letters] for letters in CLASSES]
    every = np.array(sum(codes, []))
    prior = np.zeros((128, 128))
    for own in codes:
        prior[np.ix_(own, every)] = 0.2 / (len(every) - len(own))
        prior[np.ix_(own, own)] = 0.8 / len(own)
    uniform = np.zeros((128, 128))
    uniform[np.ix_(every, every)] = 1 / len(every)
    learned = (random + PRIOR * uniform) / (random.sum(axis=1, keepdims=True) + PRIOR)
    p_random = (uniform + learned) / 2
    p_ordinary = (ordinary + PRIOR * prior) / (ordinary.sum(axis=1, keepdims=True) + PRIOR)
    out = np.zeros((128, 128))
    np.log(p_random / np.where(p_ordinary > 0, p_ordinary, 1), out=out, where=(p_random > 0) & (p_ordinary > 0))
    return out


def evidence(value: Column, ratios: np.ndarray) -> Column:
    """Sum of the log-likelihood ratios of a value's character pairs."""
    table = F.lit(ratios.ravel())
    codes = F.transform(F.split(value, ""), F.ascii)
    step = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last"))
    return F.aggregate(codes, step, lambda s, c: F.struct((s["sum"] + F.when(s["last"] > 0, F.element_at(table, s["last"] * 128 + c + 1)).otherwise(0.0)).alias("sum"), c.alias("last")))["sum"]


def find_secrets(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scan whole texts; returns (rows, spans).

    rows: row, doc_id, one for each input row. spans: row, kind, start, end (code points, end
    exclusive) of kinds assign, access, hex and random; a random span never overlaps one of the
    others. Null and empty texts have no spans; rows with the same id or text are judged alike.
    """
    scan = scanned(documents)
    base = located(scan, "assign").union(located(scan, "access")).union(located(scan, "hex"))
    ordinary = scan.where("ordinary is not null").select(F.explode("ordinary").alias("value"))
    ratios = log_ratios(pair_counts(base.select("value")), pair_counts(ordinary))
    runs = located(scan, "random").where(evidence(F.col("value"), ratios) >= EVIDENCE)
    spans = base.union(runs)
    in_row = Window.partitionBy("row").orderBy("start")
    is_base = F.col("kind") != "random"
    overlapping = (
        (F.max(F.when(is_base, F.col("end"))).over(in_row.rangeBetween(Window.unboundedPreceding, 0)) > F.col("start"))
        | (F.min(F.when(is_base, F.col("start"))).over(in_row.rangeBetween(0, Window.unboundedFollowing)) < F.col("end"))
    )
    kept = spans.withColumn("overlapping", F.coalesce(overlapping, F.lit(False))).where(is_base | ~F.col("overlapping"))
    return scan.select("row", "doc_id"), kept.select("row", "kind", "start", "end")


def summary(documents: DataFrame) -> DataFrame:
    """One row for each input row: doc_id, found array<struct<start, place, kind, end>>, in order.

    `place` is the kind's place in KINDS and breaks ties between spans that start together.
    """
    rows, spans = find_secrets(documents)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    found = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "kind", "end"))).alias("found"))
    empty = F.array().cast("array<struct<start:bigint,place:bigint,kind:string,end:bigint>>")
    return rows.join(found, "row", "left").select("doc_id", F.coalesce("found", empty).alias("found"))


def redacted(documents: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a mark; n_chars follows the new text.

    Spans that overlap are replaced together; other columns stay. Every row is redacted by its own
    text, whatever its doc_id: null and repeated ones too.
    """
    # Spans in order of start, joined where one begins before the last has ended.
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def joined(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        own = F.array(F.struct(s["start"].alias("start"), s["end"].alias("end")))
        wider = F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end")))
        return F.when(F.size(done) == 0, own).when(s["start"] < last["end"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), wider)).otherwise(F.concat(done, own))

    # Rows that agree in id and text have the same spans, so one of them is enough.
    own = documents.select(F.struct("doc_id", F.xxhash64("text").alias("copy")).alias("doc_id"), "text")
    secret = summary(own).where(F.size("found") > 0).dropDuplicates(["doc_id"])
    found = staged(secret.select(F.col("doc_id.doc_id").alias("id"), "doc_id.copy", F.aggregate("found", empty, joined).alias("spans")), "secret-spans")
    # Column references, not names: the documents may have columns of any name.
    text, spans = documents["text"], found["spans"]

    def before(s: Column, i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.element_at(spans, F.greatest(i, F.lit(1)))["end"])
        return F.concat(F.substring(text, (start + 1).cast("int"), (s["start"] - start).cast("int")), F.lit(MARK))

    tail = F.substring(text, (F.element_at(spans, -1)["end"] + 1).cast("int"), F.length(text))
    clean = F.concat(F.array_join(F.transform(spans, before), ""), tail)
    changed = {"text": clean, "n_chars": F.length(clean).cast("long")}
    both = documents.join(found, documents["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(text) == found["copy"]), "left")
    return both.select([F.when(spans.isNull(), documents[c]).otherwise(changed[c]).alias(c) if c in changed else documents[c] for c in documents.columns])
