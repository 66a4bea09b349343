"""Secrets in documents: known patterns, and strings that look random.

Assignments such as ``token = "..."``, access key ids and long hexadecimal runs
are found by pattern. Other keys have no fixed form but are drawn at random, so
every long unbroken run of key characters is put to three tests for the alphabet
it seems to be written in: are all parts of the alphabet used alike (chi-squared),
do high and low characters alternate as often as by chance (runs), and are
neighbours unrelated (serial correlation)?

Long ordinary words pass such tests now and then, short ones more often. Runs of
letters alone serve to measure that: per length, the level asked for is set so
that few of the accepted runs would be ordinary words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.arrays import let
from tidepool.sources.tables import read_table

# Pattern, part that must be long enough, and its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RUN = r"[A-Za-z0-9+/_-]{24,}"
# Words in small letters, in capitals or with a first capital, joined by marks. The repeats
# are possessive: others take stack for every part of a long chain.
WORD = "(?:[a-z]++|[A-Z]++(?![a-z])|[A-Z][a-z]*+)"
ORDINARY = f"^{WORD}(?:[_/+-]{WORD})*+$"
HEX, BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
MASK = "[SECRET]"
# Characters in the pieces from which a masked text is put together.
CHUNK = 1000
SPANS = "array<struct<start:int,kind:string,end:int>>"


def _running(values: Column, step: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """Running totals of a list of whole numbers under ``step``, without a loop over them.

    Each turn combines every number with the one 1, 2, 4, ... places before it, so the
    work grows with n log n; a fold would copy the list for every element.
    """
    def turn(v: Column, width: Column) -> Column:
        before = F.concat(F.array_repeat(F.lit(start), width), F.slice(v, F.lit(1), F.size(v) - width))
        return F.when(F.size(v) <= width, v).otherwise(F.zip_with(v, before, step)).cast("array<int>")

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(27)]), values.cast("array<int>"), turn)


def _spans(text: Column, kind: str, pattern: str, part: int, least: int) -> Column:
    """Matches from left to right, as (start, kind, end, value); positions count code points.

    A match starts after all that stands between and in the matches before it.
    """
    whole, rest = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(part)) if part else whole
    empty = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")

    def placed(matches: Column) -> Column:
        ends = _running(F.transform(matches, lambda m: F.length(m["rest"]) + F.length(m["whole"])), lambda a, b: a + b)
        return F.zip_with(matches, ends, lambda m, end: F.struct(
            (end - F.length(m["whole"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
            m["part"].alias("value")))

    matches = F.arrays_zip(whole.alias("whole"), F.slice(rest, 1, F.size(whole)).alias("rest"), parts.alias("part"))
    found = F.filter(let(matches, placed), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _tail(z: Column) -> Column:
    """Two-sided normal tail probability, by its logistic approximation."""
    z = F.least(F.abs(z), F.lit(8.0))
    return 2 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(value: Column) -> Column:
    """Probability (three tests combined) that a random string deviates as much as ``value``."""
    plain = F.translate(value, "-_", "+/")
    alphabet = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX).when(value.rlike("^[A-Z2-7]+$"), BASE32) \
        .otherwise(BASE64)
    shown = F.when(alphabet == HEX, F.lower(plain)).otherwise(plain)

    def coded(s: Column) -> Column:
        codes = F.transform(s["letters"], lambda c: F.instr(s["alphabet"], c) - F.lit(0.5))
        return F.struct(codes.alias("v"), (F.length(s["alphabet"]) / 2).alias("half"),
                        F.greatest(F.size(s["letters"]), F.lit(2)).cast("double").alias("n"))

    def measured(s: Column) -> Column:
        """What the tests need of the letters, each from one pass over them."""
        v, n, mid = s["v"], s["n"], s["half"]
        total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, b: a + b)
        after, before = F.slice(v, F.lit(2), F.size(v) - 1), F.slice(v, F.lit(1), F.size(v) - 1)
        chi = let(F.transform(v, lambda x: F.floor(4 * x / mid)), lambda eighths: total(F.transform(
            F.sequence(F.lit(0), F.lit(7)), lambda k: F.pow(F.size(F.filter(eighths, lambda e: e == k)) - n / 8, 2)
            / (n / 8))))
        return F.struct(
            n.alias("n"), chi.alias("chi"), F.size(F.filter(v, lambda x: x > mid)).cast("double").alias("high"),
            total(F.zip_with(before, after, lambda a, b: ((a > mid) != (b > mid)).cast("double"))).alias("changes"),
            total(F.transform(v, lambda x: (x - mid) * (x - mid))).alias("square"),
            total(F.zip_with(before, after, lambda a, b: (a - mid) * (b - mid))).alias("neighbours"))

    def battery(s: Column) -> Column:
        n, high = s["n"], s["high"]
        uniform = (F.pow(s["chi"] / 7, 1 / 3) - (1 - 2 / 63)) / (2 / 63) ** 0.5
        expected = 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.01)))
        serial = s["neighbours"] / F.greatest(s["square"], F.lit(0.01)) * F.sqrt(n)
        # Only an uneven alphabet speaks against chance; a very even one does not.
        tests = [_tail(F.greatest(uniform, F.lit(0.0))), _tail((s["changes"] - expected) / spread), _tail(serial)]
        return F.least(F.lit(1.0), 3 * F.least(*tests))

    # Bound once: what a lambda reads would otherwise be computed anew for every letter.
    letters = F.struct(F.split(shown, "").alias("letters"), alphabet.alias("alphabet"))
    return let(let(let(letters, coded), measured), battery)


def _long_runs(text: Column) -> Column:
    """Runs of key characters with their randomness, length class and whether they are letters only."""
    return F.transform(_spans(text, "random", RUN, 0, 24), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        randomness(s["value"]).alias("p"), F.least(F.floor(F.length(s["value"]) / 8), F.lit(16)).alias("size"),
        s["value"].rlike(ORDINARY).alias("ordinary")))


def accepted_levels(docs: DataFrame, text_col: str = "text", false_share: float = 0.05,
                    least_level: float = 0.001) -> dict[int, float]:
    """Per length class, the randomness from which runs are taken for secrets.

    Counts over all documents, per class and tenth of a power of ten: at the level
    returned, letter-only runs are at most ``false_share`` of the other runs. At
    most 17 classes with 31 steps each reach the Spark driver.
    """
    runs = docs.select(F.explode(_long_runs(F.coalesce(text_col, F.lit("")))).alias("r")).select("r.*")
    step = F.floor(-10 * F.log10(F.greatest("p", F.lit(least_level / 10))))
    counts = runs.where(F.col("p") >= least_level).groupBy("size", step.alias("step")).agg(
        F.count_if("ordinary").alias("words"), F.count_if(~F.col("ordinary")).alias("other"))
    so_far = Window.partitionBy("size").orderBy("step")
    rows = counts.select("size", "step", F.sum("words").over(so_far).alias("words"),
                         F.sum("other").over(so_far).alias("other")) \
        .where(F.col("words") <= false_share * F.col("other")).groupBy("size").agg(F.max("step").alias("step"))
    return {r["size"]: 10 ** (-(r["step"] + 1) / 10) for r in rows.collect()}


def find_secrets(docs: DataFrame, text_col: str = "text", levels: dict[int, float] | None = None) -> DataFrame:
    """Add ``secrets``: (start, kind, end) of every span, ordered by start, then kind.

    Kinds are assign, access, hex and random; a random span is only listed where
    no other one overlaps it. Null and empty texts have none. Other columns stay,
    except one named like the new one.
    """
    levels = accepted_levels(docs, text_col) if levels is None else levels
    text = F.coalesce(text_col, F.lit(""))
    order = F.create_map(*[F.lit(x) for pair in zip([*PATTERNS, "random"], range(4)) for x in pair])
    known = F.concat(*[_spans(text, kind, *how) for kind, how in PATTERNS.items()])
    known = F.transform(known, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                  s["end"].alias("end")))
    level = F.lit(None).cast("double")
    if levels:
        level = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
    random = F.filter(_long_runs(text), lambda s: ~s["ordinary"] & (
        s["p"] >= (level[s["size"]] if levels else level)))
    kept = [c for c in docs.columns if c.lower() not in ("secrets", "_known", "_random")]
    found = docs.select(*[F.col(f"`{c}`") for c in kept], known.alias("_known"), random.alias("_random"))
    alone = F.filter("_random", lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    spans = F.concat("_known", F.transform(alone, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(*[F.col(f"`{c}`") for c in kept], F.transform(by_place, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("secrets"))


def mask_secrets(found: DataFrame, text_col: str = "text", mask: str = MASK) -> DataFrame:
    """Replace each span of ``secrets`` in the text by ``mask`` and drop the list.

    Spans that overlap are masked once. A null text stays null.
    """
    text = F.col(text_col)

    def between(chunks: Column, start: Column, end: Column) -> Column:
        """Characters ``start`` to ``end`` of the text, from the chunks that hold them."""
        first = F.floor(start / CHUNK).cast("int")
        held = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * CHUNK + 1, end - start)

    def masked(s: Column) -> Column:
        # Masked so far: up to the furthest end of all spans before.
        ends = _running(F.transform(s["spans"], lambda x: x["end"]), lambda a, b: F.greatest(a, b))
        starts = F.concat(F.transform(s["spans"], lambda x: x["start"]), F.array(s["length"]))
        pieces = F.zip_with(F.concat(F.array(F.lit(0)), ends), starts, lambda at, start: F.when(
            start >= at, F.concat(between(s["chunks"], at, start), F.when(start < s["length"], mask).otherwise(""))))
        return F.array_join(pieces, "")

    parts = F.struct(F.col("secrets").alias("spans"), F.length(text).alias("length"),
                     F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)).alias("chunks"))
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, let(parts, masked)).otherwise(text)).drop("secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[of(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
