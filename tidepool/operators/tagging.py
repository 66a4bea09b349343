"""Token tagging: part of speech, entities (gazetteer or learned) and word vectors.

Models are tables learned with Spark aggregations from the tagged training
sentences: the most frequent tag of each exact token, of each lower-cased
token and of each (capitalisation, three-letter suffix) shape, plus the
overall most frequent tag. Tagging joins review tokens to these tables.
Their size is fixed by the training data, not by the text being tagged; it
is measured before each broadcast (``lookup_join``), and a table over the
limit goes through the skew-aware shuffle join instead.

Tokens carry their neighbours (``prev_token``, ``next_token``) from the
document's token array, so context rules need no window or self-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidepool.functions.arrays import let, shifted
from tidepool.operators.skew import lookup_join
from tidepool.operators.text import tokens_of
from tidepool.session import ensure_checkpoint_dir

MAX_MODEL_ROWS = 2_000_000
# Numbers in a word vector, and the size up to which a vocabulary's vectors are broadcast.
VECTOR_SIZE = 100
MAX_VECTOR_BYTES = 64 << 20
# Row limit for broadcasting the gazetteer (and its first words) to every task.
MAX_GAZETTEER_ROWS = 100_000


# ---------------------------------------------------------------- tokens with context

def tokens_with_context(docs: DataFrame, text_col: str = "document", tokens_col: str | None = None) -> DataFrame:
    """``doc_id, pos, token, prev_token, next_token`` for every token; from ``tokens_col`` if the text is split already."""
    def zipped_of(toks: Column) -> Column:
        nxt = F.slice(F.concat(F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))),
                               F.array(F.lit(None).cast("string"))), 1, F.size(toks))
        return F.arrays_zip(toks.alias("token"), shifted(toks, 1).alias("prev_token"),
                            nxt.alias("next_token"))

    tokens = F.col(tokens_col) if tokens_col else tokens_of(F.col(text_col))
    # Exploded from a column of its own, empty texts would be filtered out first, by splitting every text once more.
    return (docs.select("doc_id", F.posexplode(let(tokens, zipped_of)).alias("pos", "z"))
            .select("doc_id", "pos", "z.token", "z.prev_token", "z.next_token"))


def shape_key(token: Column) -> Column:
    """Capitalisation class and lower-cased three-letter suffix, e.g. ``X|ing``."""
    cls = (F.when(token.rlike(r"^\p{Lu}"), F.lit("X"))
           .when(token.rlike(r"^\p{Ll}"), F.lit("x"))
           .when(token.rlike(r"^\p{N}"), F.lit("9"))
           .otherwise(F.lit("#")))
    return F.concat(cls, F.lit("|"), F.lower(F.substring(token, -3, 3)))


# ---------------------------------------------------------------- lookup tagger

@dataclass
class LookupTagger:
    """Most frequent tag per exact token, per lower-cased token and per shape."""

    by_token: DataFrame
    by_lower: DataFrame
    by_shape: DataFrame
    default: str


def _most_frequent(df: DataFrame, key: str, tag: str, out: str) -> DataFrame:
    counts = df.groupBy(key, tag).agg(F.count("*").alias("_n"))
    rank = Window.partitionBy(key).orderBy(F.col("_n").desc(), F.col(tag).asc())
    return (counts.withColumn("_r", F.row_number().over(rank)).where("_r = 1")
            .select(key, F.col(tag).alias(out)))


def train_lookup_tagger(tagged: DataFrame, tag_col: str,
                        token_col: str = "token") -> LookupTagger:
    """Learn the three tag tables and the default tag from ``tagged`` tokens.

    The tables are checkpointed, as every lookup reads them again.
    """
    ensure_checkpoint_dir(tagged.sparkSession)
    base = tagged.select(F.col(token_col).alias("token"), F.col(tag_col).alias("tag"))
    by_token = _most_frequent(base, "token", "tag", "t_token")
    by_lower = _most_frequent(base.withColumn("lower", F.lower("token")), "lower", "tag",
                              "t_lower")
    by_shape = _most_frequent(base.withColumn("shape", shape_key(F.col("token"))), "shape",
                              "tag", "t_shape")
    default = (base.groupBy("tag").agg(F.count("*").alias("n"))
               .orderBy(F.col("n").desc(), F.col("tag").asc()).first()["tag"])
    return LookupTagger(by_token.checkpoint(), by_lower.checkpoint(), by_shape.checkpoint(), default)


def apply_lookup(tokens: DataFrame, model: LookupTagger, token_col: str = "token",
                 prefix: str = "") -> DataFrame:
    """Add ``<prefix>tag`` from the first table that knows the token, else the default."""
    k1, k2, k3 = f"{prefix}_k1", f"{prefix}_k2", f"{prefix}_k3"
    tok = F.col(token_col)
    keyed = tokens.select("*", tok.alias(k1), F.lower(tok).alias(k2), shape_key(tok).alias(k3))
    out = lookup_join(keyed, model.by_token.withColumnRenamed("token", k1), k1, MAX_MODEL_ROWS)
    out = lookup_join(out, model.by_lower.withColumnRenamed("lower", k2), k2, MAX_MODEL_ROWS)
    out = lookup_join(out, model.by_shape.withColumnRenamed("shape", k3), k3, MAX_MODEL_ROWS)
    tag = F.coalesce("t_token", "t_lower", "t_shape", F.lit(model.default))
    return (out.withColumn(f"{prefix}tag", F.when(tok.isNull(), F.lit(None)).otherwise(tag))
            .drop(k1, k2, k3, "t_token", "t_lower", "t_shape"))


def tag_pos(tokens: DataFrame, model: LookupTagger) -> DataFrame:
    """``doc_id, pos, token, tag`` with a part-of-speech tag for every token."""
    return apply_lookup(tokens, model).select("doc_id", "pos", "token", "tag")


# ---------------------------------------------------------------- learned entities

def _entity_type(tag: Column) -> Column:
    return F.when(tag.isNull() | (tag == "O"), F.lit("O")).otherwise(F.substring(tag, 3, F.length(tag)))


def tag_entities_learned(tokens: DataFrame, model: LookupTagger, names_only: bool = False) -> DataFrame:
    """``doc_id, pos, token, iob`` from the learned entity tables.

    The token's own tag comes from the tables; the previous token is tagged
    by the same tables, and an inside tag (``I-X``) whose previous token is
    not of type X becomes ``B-X``, so every chunk starts with B. With ``names_only``
    tokens tagged O are left out, and those before them are not looked up.
    """
    own = apply_lookup(tokens, model, "token", "own_")
    if names_only:
        own = own.where("own_tag != 'O'")
    both = apply_lookup(own, model, "prev_token", "prev_")
    t = F.col("own_tag")
    prev_type = _entity_type(F.col("prev_tag"))
    iob = (F.when(t.startswith("I-") & (prev_type != _entity_type(t)),
                  F.concat(F.lit("B-"), _entity_type(t)))
           .otherwise(t))
    return both.select("doc_id", "pos", "token", iob.alias("iob"))


# ---------------------------------------------------------------- gazetteer entities

def tokens_with_following(docs: DataFrame, following: int,
                          text_col: str = "document") -> DataFrame:
    """``doc_id, pos, token, next`` where ``next`` holds up to ``following`` later tokens."""
    def zipped_of(toks: Column) -> Column:
        n = F.size(toks)
        nexts = [F.slice(F.concat(F.slice(toks, k + 1, F.greatest(n - k, F.lit(0))),
                                  F.array_repeat(F.lit(None).cast("string"), k)), 1, n)
                 .alias(f"n{k}") for k in range(1, following + 1)]
        return F.arrays_zip(toks.alias("token"), *nexts)

    staged = docs.select("doc_id", let(tokens_of(F.col(text_col)), zipped_of).alias("_z"))
    exploded = staged.select("doc_id", F.posexplode("_z").alias("pos", "z"))
    nxt = F.array(*[F.col(f"z.n{k}") for k in range(1, following + 1)]) if following else \
        F.array().cast("array<string>")
    return exploded.select("doc_id", "pos", F.col("z.token").alias("token"),
                           F.filter(nxt, lambda x: x.isNotNull()).alias("next"))


def gazetteer_table(gazetteer: DataFrame) -> DataFrame:
    """``phrase, entity_type, k, first`` for phrases made of non-empty words."""
    words = F.split(F.col("phrase"), " ")
    return (gazetteer.select("phrase", "entity_type", words.alias("_w"))
            .where(~F.exists("_w", lambda w: w == ""))
            .select("phrase", "entity_type", F.size("_w").alias("k"),
                    F.element_at("_w", 1).alias("first")))


def _gazetteer_matches(docs: DataFrame, gazetteer: DataFrame, text_col: str) -> DataFrame:
    """``doc_id, end, chosen`` of documents with a match: what :func:`tag_entities_gazetteer` takes.

    ``chosen`` holds the matches in order, with the untagged tokens before each as its
    ``gap``; ``end`` is the position after the last. N-grams are formed only at tokens that
    start some phrase, and only matching ones are shuffled, to the greedy choice of their
    document.
    """
    phrases = gazetteer_table(gazetteer)
    max_k = int(phrases.agg(F.max("k")).first()[0] or 1)
    tokens = tokens_with_following(docs, max_k - 1, text_col)
    firsts = phrases.select(F.col("first").alias("token")).distinct()
    starts = lookup_join(tokens, firsts, "token", MAX_GAZETTEER_ROWS, "left_semi")
    words = F.concat(F.array("token"), F.col("next"))
    grams = starts.select("doc_id", "pos", F.explode(F.sequence(
        F.lit(1), F.least(F.size(words), F.lit(max_k)))).alias("k"), words.alias("_words"))
    grams = grams.select("doc_id", "pos", "k",
                         F.array_join(F.slice("_words", 1, F.col("k")), " ").alias("phrase"))
    # A phrase fixes its word count, so matching on the phrase alone is exact.
    table = phrases.select("phrase", "entity_type")
    cands = lookup_join(grams, table, "phrase", MAX_GAZETTEER_ROWS, "inner")
    per_doc = (cands.groupBy("doc_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.col("pos").cast("int").alias("pos"), (-F.col("k")).alias("neg_k"),
                   "phrase", "entity_type"))).alias("c")))
    init = F.struct(F.lit(0).alias("end"),
                    F.array().cast("array<struct<gap:int,pos:int,k:int,type:string,phrase:string>>").alias("chosen"))
    found = F.aggregate(
        "c", init,
        lambda acc, c: F.when(c["pos"] >= acc["end"], F.struct(
            (c["pos"] - c["neg_k"]).alias("end"),
            F.array_append(acc["chosen"], F.struct(
                (c["pos"] - acc["end"]).alias("gap"), c["pos"].alias("pos"), (-c["neg_k"]).alias("k"),
                c["entity_type"].alias("type"), c["phrase"].alias("phrase")))
            .alias("chosen"))).otherwise(acc))
    return per_doc.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def tag_entities_gazetteer(docs: DataFrame, gazetteer: DataFrame,
                           text_col: str = "document") -> DataFrame:
    """``doc_id, pos, token, iob`` from exact, case-sensitive gazetteer matches.

    At each position the longest phrase whose words equal the next tokens is
    taken (first phrase in sorted order on a tie) and scanning resumes after
    it; other tokens are O. Matches join whole documents, which are split into
    tokens only afterwards, so no token is shuffled.
    """
    found = _gazetteer_matches(docs, gazetteer, text_col)
    untagged = lambda n: F.array_repeat(F.lit("O"), n)
    tagged = F.transform("chosen", lambda m: F.concat(
        untagged(m["gap"]), F.array(F.concat(F.lit("B-"), m["type"])),
        F.array_repeat(F.concat(F.lit("I-"), m["type"]), m["k"] - 1)))

    def with_tags(tokens: Column) -> Column:
        rest = untagged(F.size(tokens) - F.coalesce("end", F.lit(0)))
        tags = F.concat(F.coalesce(F.flatten(tagged), F.array().cast("array<string>")), rest)
        return F.arrays_zip(tokens.alias("token"), tags.alias("iob"))

    return (docs.select("doc_id", text_col).join(found, "doc_id", "left")
            .select("doc_id", let(tokens_of(F.col(text_col)), with_tags).alias("_z"))
            .select("doc_id", F.posexplode("_z").alias("pos", "z")).select("doc_id", "pos", "z.*"))


def gazetteer_chunks(docs: DataFrame, gazetteer: DataFrame, text_col: str = "document") -> DataFrame:
    """``doc_id, start_pos, end_pos, type, entity`` of every gazetteer match.

    The same rows as :func:`entity_chunks` of the tagged tokens, since each match is a
    chunk of its own, but without the tokens.
    """
    found = _gazetteer_matches(docs, gazetteer, text_col).select("doc_id", F.explode("chosen").alias("m"))
    return found.select("doc_id", F.col("m.pos").alias("start_pos"), (F.col("m.pos") + F.col("m.k") - 1).alias("end_pos"),
                        "m.type", F.col("m.phrase").alias("entity"))


# ---------------------------------------------------------------- chunks

def entity_chunks(tagged: DataFrame) -> DataFrame:
    """``doc_id, start_pos, end_pos, type, entity`` from token tags.

    A chunk starts at B-X, or at I-X whose previous position is not tagged B-X
    or I-X, and continues over directly following I-X. Only tagged tokens are
    shuffled, once, by document; chunks are numbered by a running count of starts.
    """
    in_order = Window.partitionBy("doc_id").orderBy("pos")
    kind = F.expr("substring(iob, 3)")
    before = F.lag(F.struct("pos", "iob", kind.alias("type"))).over(in_order)
    continues = F.col("iob").startswith("I-") & (before["pos"] == F.col("pos") - 1) \
        & (before["type"] == kind) & before["iob"].rlike("^[BI]-")
    starts = F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)
    numbered = (tagged.where(F.col("iob").isNotNull() & (F.col("iob") != "O"))
                .select("doc_id", F.col("pos").cast("int").alias("pos"), "token", "iob")
                .select("*", kind.alias("type"), starts.alias("starts"))
                .withColumn("chunk", F.sum("starts").over(in_order)))
    words = F.transform(F.sort_array(F.collect_list(F.struct("pos", "token"))), lambda t: t["token"])
    return (numbered.groupBy("doc_id", "chunk")
            .agg(F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos"),
                 F.max("type").alias("type"), F.array_join(words, " ").alias("entity")).drop("chunk"))


def frequent_entities(chunks: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (entity, type) chunks with their document counts."""
    return (chunks.groupBy("entity", "type")
            .agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs"))
            .orderBy(F.col("n").desc(), F.col("entity").asc(), F.col("type").asc())
            .limit(k))


def entities_per_document(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """``doc_id, entities, entity_types`` in start order; empty arrays when none."""
    per_doc = (chunks.groupBy("doc_id")
               .agg(F.sort_array(F.collect_list(F.struct("start_pos", "entity", "type")))
                    .alias("c")))
    empty = F.array().cast("array<string>")
    return (docs.select("doc_id").join(per_doc, "doc_id", "left")
            .select("doc_id",
                    F.coalesce(F.transform("c", lambda x: x["entity"]), empty).alias("entities"),
                    F.coalesce(F.transform("c", lambda x: x["type"]), empty)
                    .alias("entity_types")))


# ---------------------------------------------------------------- vectors

def token_vectors(tokens: DataFrame, vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """``doc_id, pos, token, vector``: the vector of the lower-cased token, zeros if unknown.

    Vectors are as long as those of the vocabulary; an empty one gives ``VECTOR_SIZE`` zeros.
    """
    if dim is None:
        dim = int(vectors.select(F.max(F.size("vector"))).first()[0] or VECTOR_SIZE)
    vocab = vectors.select(F.col("word").alias("_w"), "vector")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    keyed = tokens.withColumn("_w", F.lower(F.col("token")))
    return (lookup_join(keyed, vocab, "_w", MAX_VECTOR_BYTES // (4 * dim + 64))
            .select("doc_id", "pos", "token", F.coalesce("vector", zeros).alias("vector")))
