"""Find licence notices by diagonal voting.

Every pair of neighbouring words is looked up among the notices' word pairs.  A hit votes
for the diagonal (place in the text minus place in the notice), so a notice that stands in
the text word for word collects all its votes on one diagonal, and one with words added or
missing on a few neighbouring ones.  Hits on several diagonals are then verified: only those
that follow each other in the text as they do in the notice count.  Where a notice goes on with
terms that make it another licence, the longest notice at that place stands, and all words
of its terms must be there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillscore.sources.tables import read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Wordings that licences ask to be put on a work, with the label each stands for.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version": "gpl",
    "creative commons attribution": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "mpl 2 0": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
}
# Words that turn a notice into that of another licence when they follow it.
TERMS = {
    "creative commons attribution": {
        "noncommercial": "cc-by-nc", "sharealike": "cc-by-sa", "noderivatives": "cc-by-nd", "noderivs": "cc-by-nd",
        "noncommercial sharealike": "cc-by-nc-sa", "noncommercial noderivatives": "cc-by-nc-nd", "noncommercial noderivs": "cc-by-nc-nd"},
}
SHIFT = 3  # neighbouring diagonals this far apart still belong to one notice
LEAST_SHARE = 0.75  # of a notice's word pairs
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def in_order(lines: Column, votes: Column) -> Column:
    """The most word pairs of a notice that a span holds in the notice's order.

    Each line is a diagonal with the bits of the notice's pairs that were hit on it.  From one
    pair to the next the diagonal may change by SHIFT, so only hits close by can come before.
    """
    spots = lambda line: F.filter(F.sequence(F.lit(0), votes - 1), lambda spot: F.getbit(line["spots"], spot) == 1)
    hits = F.flatten(F.transform(lines, lambda line: F.transform(
        spots(line), lambda spot: F.struct((line["diagonal"] + spot).alias("place"), spot.alias("spot")))))
    longest = lambda chains: F.coalesce(F.array_max(F.transform(chains, lambda chain: chain["length"])), F.lit(0))

    def extend(seen: Column, hit: Column) -> Column:
        before = F.filter(seen["near"], lambda x: (x["place"] < hit["place"]) & (x["spot"] < hit["spot"])
                          & (F.abs(x["place"] - x["spot"] - hit["place"] + hit["spot"]) <= SHIFT))
        near = F.filter(seen["near"], lambda x: x["place"] >= hit["place"] - votes - SHIFT)
        chain = F.struct(hit["place"].alias("place"), hit["spot"].alias("spot"), (longest(before) + 1).alias("length"))
        return F.struct(F.array_append(near, chain).alias("near"), F.greatest(seen["best"], longest(seen["near"])).alias("best"))

    none = F.struct(F.array().cast("array<struct<place: int, spot: int, length: int>>").alias("near"), F.lit(0).alias("best"))
    return F.aggregate(F.array_sort(hits), none, extend, lambda seen: F.greatest(seen["best"], longest(seen["near"])))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Count licence phrases in each document and name the licences it mentions.

    Takes doc_id and text; other columns are ignored.  Returns doc_id, n_words, n_base,
    first_word, last_word, base_labels, labels and score (the largest share of a notice
    that was found).  Null and empty texts have no words.  Rows that share a doc_id are
    reported as one.
    """
    spark = docs.sparkSession
    # ``terms`` has a bit for each word pair that must be found.
    known = [(t, x, True, 0) for t, x in PHRASES.items()] + [(t, x, False, 0) for t, x in NOTICES.items()]
    known += [(f"{t} {more}", x, False, sum(1 << t.count(" ") + i for i in range(len(more.split()))))
              for t, terms in TERMS.items() for more, x in terms.items()]
    notices = spark.createDataFrame([(n, *row) for n, row in enumerate(known)],
                                    "notice int, wording string, label string, exact boolean, terms long")
    notices = notices.withColumn("parts", F.split("wording", " ")).withColumn("votes", F.size("parts") - 1)
    pairs = notices.select("notice", "label", "exact", "terms", "votes", "parts", F.posexplode(F.slice("parts", 1, F.col("votes"))).alias("spot", "one"))
    pairs = pairs.withColumn("two", F.col("parts")[F.col("spot") + 1]).withColumn("key", F.xxhash64("one", "two")).drop("parts")

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), upper, lower), F.lit(WORD), F.lit(0))
    # The one-element explode keeps the optimizer from splitting the text again for each use.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.array(words)).alias("words"))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    places = texts.select("doc_id", "words", F.posexplode_outer(F.zip_with("words", following, lambda a, b: F.xxhash64(a, b))).alias("place", "key"))
    same = (F.get("words", F.col("place")) == F.col("one")) & (F.get("words", F.col("place") + 1) == F.col("two"))
    hits = (places.join(F.broadcast(pairs), "key", "left").where("notice is not null or coalesce(place, 0) = 0")
            .select("doc_id", F.size("words").cast("long").alias("n_words"), "notice", "label", "exact", "terms", "votes", "spot", "place", same.alias("same")))
    hits = hits.withColumn("notice", F.when(F.col("same"), F.col("notice")))
    diagonals = hits.groupBy("doc_id", "notice", F.when(F.col("notice").isNotNull(), F.col("place") - F.col("spot")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"), F.max("label").alias("label"), F.max("exact").alias("exact"), F.max("terms").alias("terms"),
        F.max("votes").alias("votes"), F.expr("bit_or(if(notice is null, 0L, shiftleft(1L, spot)))").alias("spots"))
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    far = (F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT) | F.col("exact")
    spans = (diagonals.withColumn("span", F.sum(F.when(far, 1).otherwise(0)).over(order)).groupBy("doc_id", "notice", "span")
             .agg(F.max("n_words").alias("n_words"), F.max("label").alias("label"), F.max("exact").alias("exact"),
                  F.min("diagonal").cast("long").alias("start"), F.max("votes").alias("votes"), F.bit_count(F.bit_or("spots")).alias("got"),
                  (F.bit_or("spots").bitwiseAND(F.max("terms")) == F.max("terms")).alias("complete"),
                  F.collect_list(F.struct("diagonal", "spots")).alias("lines")))
    unsure = (F.size("lines") > 1) & (F.col("got") >= LEAST_SHARE * F.col("votes"))
    spans = spans.withColumn("share", F.when(unsure, in_order(F.col("lines"), F.col("votes"))).otherwise(F.col("got")) / F.col("votes"))
    base = F.col("exact") & (F.col("share") == 1)
    notice = ~F.col("exact") & F.col("complete") & (F.col("share") >= LEAST_SHARE)
    longest = F.max(F.when(notice, F.col("votes"))).over(Window.partitionBy("doc_id", "start"))
    spans = spans.withColumn("stands", notice & (F.col("votes") == longest))
    found = base | F.col("stands")
    named = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), named(base).alias("base_labels"), named(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence phrases and licences of every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))
