"""What reviews say about the book catalogue: names they mention, and words that mark a category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.arrays import let
from tidepool.functions.porter import porter_stem
from tidepool.operators.skew import skew_split_join
from tidepool.operators.text import cleaned_arrays, tokenize, tokens_of
from tidepool.session import stored

# An item in single or double quotes, and a whole list of them.
ITEM = "(?:'[^']*+'|\"[^\"]*+\")"
ITEMS = rf"^\[{ITEM}(?:, {ITEM})*+\]$"
# Tokens of names that are sent to all tasks; a longer list takes a shuffle join.
SENT_TOKENS = 200_000


def listed_items(text: Column) -> Column:
    """The items of a list such as ``['A B', "C'D"]``; null for any other text."""
    quoted = F.regexp_extract_all(text, F.lit(ITEM), F.lit(0))
    return F.when(text.rlike(ITEMS), F.transform(quoted, lambda s: F.substring(s, F.lit(2), F.length(s) - 2)))


def catalog_names(books: DataFrame) -> DataFrame:
    """``kind, name, titles``: every author and publisher, and how many catalogue rows name them."""
    authors = F.array_distinct(listed_items(F.col("authors")))
    named = books.select(F.explode(authors).alias("name")).select(F.lit("author").alias("kind"), "name")
    published = books.where("publisher is not null").select(F.lit("publisher").alias("kind"), F.col("publisher").alias("name"))
    return named.unionByName(published).groupBy("kind", "name").agg(F.count("*").alias("titles"))


def phrase_places(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, doc_id, n``: how often each document holds each phrase, overlaps included.

    ``phrases`` are tokens joined by blanks. A phrase is looked for where its rarest token
    stands, so common words of a name cost nothing. Only documents with such a token
    are read again to compare the whole phrase.
    """
    tokens = tokenize(docs)
    words = phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("at", "token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("uses"))
    # A token that no document has rules its phrase out.
    rarest = words.join(counts, "token", "left").groupBy("phrase").agg(
        F.min_by(F.struct("at", "token"), F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "at")).alias("rare"),
        F.min(F.coalesce("uses", F.lit(0))).alias("uses")).where("uses > 0").select("phrase", "rare.*")
    anchors = stored(rarest, "phrase_anchors")
    if anchors.count() <= SENT_TOKENS:
        found = tokens.join(F.broadcast(anchors), "token")
    else:
        found = skew_split_join(tokens, anchors, "token", dim_unique=False)
    starts = found.select("doc_id", "phrase", (F.col("pos") - F.col("at")).alias("start")).where("start >= 0") \
        .groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "start")).alias("places"))
    there = let(tokens_of(F.col("document")), lambda t: F.filter("places", lambda p: F.array_join(
        F.slice(t, p["start"] + 1, F.size(F.split(p["phrase"], " "))), " ") == p["phrase"]))
    return docs.join(starts, "doc_id").select("doc_id", F.explode(there).alias("p")) \
        .groupBy("doc_id", F.col("p.phrase").alias("phrase")).agg(F.count("*").alias("n"))


def catalog_mentions(docs: DataFrame, books: DataFrame) -> DataFrame:
    """``kind, name, titles, mentions, reviews`` of every author and publisher.

    A mention is a place where a document's tokens equal those of the name, upper and
    lower case told apart. Names without tokens are left out, those never mentioned have 0.
    """
    names = stored(catalog_names(books).withColumn("phrase", F.array_join(tokens_of(F.col("name")), " "))
                   .where("phrase != ''"), "catalog_names")
    uses = phrase_places(docs, names.select("phrase").distinct()).groupBy("phrase") \
        .agg(F.sum("n").alias("mentions"), F.count("*").alias("reviews"))
    return names.join(uses, "phrase", "left").select(
        "kind", "name", "titles", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("mentions", "reviews")])


def category_keywords(reviews: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """``category, rank, stem, n, keyness``: the ``k`` stems that set a category's reviews apart.

    A review counts once for each category that the catalogue gives its title. Keyness is
    the log-likelihood ratio of a stem's use in the category against all others; only
    stems that are more frequent there qualify. Words are counted per title before
    titles meet their categories, so a title with very many reviews is as cheap as any.
    """
    clean = F.transform(cleaned_arrays(F.coalesce("review_text", F.lit("")))["clean"], lambda s: s["w"])
    words = reviews.where("title is not null").select("title", F.explode(clean).alias("word")) \
        .groupBy("title", "word").agg(F.count("*").alias("n"))
    categories = books.where("categories is not null").select("title", F.col("categories").alias("category")).distinct()
    counts = stored(words.join(categories, "title").groupBy("category", "word").agg(F.sum("n").alias("n"))
                    .groupBy("category", porter_stem("word").alias("stem")).agg(F.sum("n").alias("a")), "category_stems")
    in_category = counts.groupBy("category").agg(F.sum("a").alias("c"))
    everywhere = counts.groupBy("stem").agg(F.sum("a").alias("uses"))
    whole = counts.select(F.coalesce(F.sum("a"), F.lit(0))).scalar()
    # Products of two counts may exceed 64 bits.
    exact = lambda x: F.col(x).cast("decimal(19,0)")
    double = lambda x: F.col(x).cast("double")
    share = (double("a") + double("b")) / (double("c") + double("d"))
    keyness = 2 * (double("a") * F.ln(double("a") / (double("c") * share))
                   + F.when(F.col("b") == 0, 0.0).otherwise(double("b") * F.ln(double("b") / (double("d") * share))))
    scored = counts.join(in_category, "category").join(everywhere, "stem") \
        .select("category", "stem", "a", (F.col("uses") - F.col("a")).alias("b"), "c", (whole - F.col("c")).alias("d")) \
        .where(exact("a") * exact("d") > exact("b") * exact("c")).withColumn("keyness", keyness)
    in_order = Window.partitionBy("category").orderBy(F.desc("keyness"), "stem")
    return scored.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k) \
        .select("category", "rank", "stem", F.col("a").alias("n"), "keyness")
