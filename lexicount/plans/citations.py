"""What citations say about records: their influence, and which of them belong together.

A citation is a distinct (key, value) pair of a key/value file: the record `key`
cites the record `value`. Lines without a key or a value cite nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.util import col_of
from lexicount.operators.ranking import top_k_per_group
from lexicount.plans.reference_sql import PARSED_RECORDS as _RECORDS
from lexicount.session import new_output_dir
from lexicount.sources.sinks import write_table
from lexicount.sources.text_files import read_key_values

# Share of its rank that a record hands on to those that it cites.
DAMPING = 0.85
# Greatest relative error of a rank.
ERROR = 0.0005
TOP_K = 10
# Keys that both records of a related pair must have in common.
LEAST_TOGETHER = 2
# Citations of a key up to which its pairs of records are always listed.
LISTED = 500
# Listed pairs for each citation, where longer lists are listed too.
PAIRS = 8
# Pairs that one task makes, about, and classes of a long list that it compares with all others of that list.
TASK_ROWS = 1_000_000
SHARE = 100


def citations(records: DataFrame) -> DataFrame:
    """Each citation once: key, value."""
    return records.where("key <> '' AND value <> ''").select("key", "value").distinct()


# ---------------------------------------------------------------- influence


def citation_ranks(cited: DataFrame, damping: float = DAMPING, error: float = ERROR) -> DataFrame:
    """Influence of every record that cites or is cited: record, cited_by, rank.

    A rank is the chance of meeting the record on an endless walk that follows a
    random citation with probability `damping`, and otherwise, or where nothing
    is cited, goes on at any record.

    All ranks are proportional to weights that need no correction for records
    without citations: each starts with 1, and passes on what it receives. Only
    what is on its way takes part in a step, so records that nobody cites drop
    out after the first one. The weight on its way shrinks by `damping` at
    least in each step, which bounds all that can still arrive.
    """
    spark = cited.sparkSession
    cites = cited.groupBy("key").agg(F.count(F.lit(1)).alias("cites"))
    links = write_table(cited.join(cites, "key").select("key", "value", (damping / F.col("cites")).alias("share")), None, "citations")
    records = links.select(F.col("key").alias("record"), F.lit(0).alias("cited")).unionByName(
        links.select(F.col("value").alias("record"), F.lit(1).alias("cited"))
    ).groupBy("record").agg(F.sum("cited").alias("cited_by"))

    steps = new_output_dir(spark, "weights")
    moving, arrived, total = links.withColumn("weight", F.lit(1.0)), [], 0.0
    while True:
        arrived.append(f"{steps}/{len(arrived)}")
        received = moving.groupBy(F.col("value").alias("record")).agg(F.sum(F.col("weight") * F.col("share")).alias("weight"))
        received.write.mode("errorifexists").parquet(arrived[-1])
        received = spark.read.schema(received.schema).parquet(arrived[-1])
        passed = received.agg(F.sum("weight")).first()[0] or 0.0
        total += passed
        if passed * damping <= error * (1 - damping):
            break
        moving = received.join(links, F.col("record") == F.col("key"))

    weights = spark.read.schema(received.schema).parquet(*arrived).groupBy("record").agg(F.sum("weight").alias("weight"))
    whole = total + records.agg(F.count(F.lit(1))).scalar()
    return records.join(weights, "record", "left").select(
        "record", "cited_by", ((1 + F.coalesce("weight", F.lit(0.0))) / whole).alias("rank")
    )


def citation_rank_job(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Rank the records of key/value text files by influence, and write the ranks as a table."""
    return write_table(citation_ranks(citations(read_key_values(spark, source))), out, "citation-ranks")


_CITED = f"""{_RECORDS},
cited AS (SELECT DISTINCT key, value FROM records WHERE key <> '' AND value <> '')"""

CITATION_RANKS_SQL = f"""WITH RECURSIVE {_CITED},
links AS (SELECT key, value, {DAMPING} / count(*) OVER (PARTITION BY key) AS share FROM cited),
steps AS (SELECT 0 AS step, record, CAST(1 AS DOUBLE) AS weight FROM (SELECT key AS record FROM cited UNION SELECT value FROM cited)
          UNION ALL SELECT step + 1, value, sum(weight * share) FROM steps JOIN links ON record = key
          GROUP BY step, value HAVING sum(weight * share) > 1e-12)
SELECT record, (SELECT count(*) FROM cited WHERE value = record) AS cited_by, sum(weight) / (SELECT sum(weight) FROM steps) AS rank
FROM steps GROUP BY record"""


# ---------------------------------------------------------- related records


def _strength(together: str | Column, one: str, other: str) -> Column:
    return F.round(col_of(together) / F.sqrt(F.col(one).cast("double") * F.col(other)), 6)


def _longest_listed(sizes: DataFrame) -> int:
    """Citations of a key up to which its pairs are listed: as many as give PAIRS pairs for each citation, LISTED at least."""
    lengths = sizes.groupBy("cites").agg(F.count(F.lit(1)).alias("keys"))  # few: they add up to the citations at most
    so_far = Window.orderBy("cites").rowsBetween(Window.unboundedPreceding, 0)
    pairs = F.sum(F.col("keys") * F.col("cites").cast("double") * (F.col("cites") - 1) / 2).over(so_far)
    every = F.sum(F.col("keys") * F.col("cites")).over(Window.partitionBy())
    fits = lengths.select("cites", (pairs <= PAIRS * every).alias("fits")).where("fits")
    return max(LISTED, fits.agg(F.max("cites")).first()[0] or 0)


def _tasks(rows: float | None) -> int:
    """Partitions for a join that makes so many rows. Its input says little about them, so Spark can't choose."""
    return 1 + int(rows or 0) // TASK_ROWS


def _alike_by_long_lists(known: DataFrame, k: int, least: int) -> DataFrame:
    """record, related, together, strength from long lists alone: enough of them for the best k of each record.

    Records that stand on the same long lists and are cited equally often are
    equally related to any other record. They form a class, and the first names
    of a class stand for all of it: one more than k, as a record isn't related
    to itself. So only classes are compared, never their members.

    Two classes with `least` lists in common meet at the first of these, which
    can't be among the last ones of either; so the longest lists compare nothing.
    """
    same = ["long", "cited_by"]
    members = known.where(F.size("long") >= least)
    first = top_k_per_group(members, same, ["record"], k + 1).groupBy(*same).agg(F.sort_array(F.collect_list("record")).alias("names"))
    classes = write_table(first.withColumn("class", F.monotonically_increasing_id()), None, "record-classes")
    listed = classes.select("class", *same, F.get("names", F.lit(0)).alias("name"), F.explode(F.slice("long", F.lit(1), F.size("long") - (least - 1))).alias("key"))
    on_list = listed.groupBy("key").agg(F.count(F.lit(1)).alias("classes"))
    tasks = _tasks(on_list.agg(F.sum(F.col("classes").cast("double") * F.col("classes"))).first()[0])
    # The classes of a list are dealt out, and each share meets all of them.
    listed = listed.join(on_list.select("key", F.ceil(F.col("classes") / SHARE).alias("shares")), "key")
    one = listed.withColumn("share", F.pmod("class", "shares")).drop("shares", "name").repartition(tasks, "key", "share")
    other = listed.select(
        "key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"), F.col("class").alias("other"),
        F.col("long").alias("other_long"), F.col("cited_by").alias("other_cited_by"), "name"
    ).repartition(tasks, "key", "share")
    common = F.array_intersect("long", "other_long")
    pairs = one.join(other, ["key", "share"]).where((F.size(common) >= least) & (F.get(common, F.lit(0)) == F.col("key")))
    alike = pairs.select("class", "other", "name", F.size(common).cast("bigint").alias("together"), _strength(F.size(common), "cited_by", "other_cited_by").alias("strength"))
    # The best names stand in the classes that are best by their first name.
    best = top_k_per_group(alike, "class", [F.desc("strength"), "name"], k + 1).drop("name", "position")
    named = best.join(classes.select(F.col("class").alias("other"), F.explode("names").alias("related")), "other")
    named = top_k_per_group(named, "class", [F.desc("strength"), "related"], k + 1).join(classes.select("class", *same), "class")
    return members.join(named, same).where("record <> related").select("record", "related", "together", "strength")


def related_records(cited: DataFrame, k: int = TOP_K, least: int = LEAST_TOGETHER, listed: int | None = None) -> DataFrame:
    """The k records that are most often cited together with each one: record, position, related, together, strength.

    `strength` is the number of keys that cite both, over the geometric mean of
    the numbers that cite each. Pairs are listed for keys with up to `listed`
    citations, chosen so that their number grows with the citations. Longer lists
    would give pairs by the square; they are few, and every record carries the
    numbers of those that it stands on. These complete the counts of listed
    pairs, and `_alike_by_long_lists` finds the pairs that no short list has.
    """
    sizes = write_table(cited.groupBy("key").agg(F.count(F.lit(1)).alias("cites")), None, "list-sizes")
    listed = _longest_listed(sizes) if listed is None else listed
    is_long = F.col("cites") > listed
    # Numbered from the shortest: few, as each holds more than `listed` citations.
    numbers = sizes.where(is_long).select("key", F.row_number().over(Window.orderBy("cites", "key")).alias("number"))
    sized = write_table(cited.join(write_table(numbers, None, "long-lists"), "key", "left"), None, "numbered-citations")
    known = write_table(sized.groupBy(F.col("value").alias("record")).agg(
        F.count(F.lit(1)).alias("cited_by"), F.sort_array(F.collect_list("number")).alias("long")
    ), None, "cited-records")
    tasks = _tasks(sizes.where(~is_long).agg(F.sum(F.col("cites").cast("double") * F.col("cites"))).first()[0])
    short = sized.where("number IS NULL").select("key", "value").repartition(tasks, "key")
    pairs = short.withColumnRenamed("value", "record").join(short.withColumnRenamed("value", "related"), "key").where("record < related")
    counted = pairs.groupBy("record", "related").agg(F.count(F.lit(1)).alias("short"))
    other = known.select(F.col("record").alias("related"), F.col("cited_by").alias("other_cited_by"), F.col("long").alias("other_long"))
    # Most pairs stand on one list only, and go before they meet the other record.
    possible = counted.join(known, "record").where(F.col("short") + F.size("long") >= least)
    both = possible.join(other, "related").withColumn(
        "together", F.col("short") + F.size(F.array_intersect("long", "other_long"))
    ).where(F.col("together") >= least)
    both = both.select("record", "related", "together", _strength("together", "cited_by", "other_cited_by").alias("strength"))
    ways = F.explode(F.array(F.struct("record", "related"), F.struct(F.col("related").alias("record"), F.col("record").alias("related"))))
    found = both.select(ways.alias("pair"), "together", "strength").select("pair.*", "together", "strength")
    # A pair found both ways has its full count on the short lists' side.
    every = found.unionByName(_alike_by_long_lists(known, k, least)).groupBy("record", "related").agg(
        F.max("together").alias("together"), F.max("strength").alias("strength")
    )
    return top_k_per_group(every, "record", [F.desc("strength"), "related"], k).select(
        "record", "position", "related", "together", "strength"
    )


def related_records_job(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Find the related records of key/value text files, and write them as a table."""
    return write_table(related_records(citations(read_key_values(spark, source))), out, "related-records")


RELATED_RECORDS_SQL = f"""WITH {_CITED},
n AS (SELECT value, count(*) AS n FROM cited GROUP BY value),
pairs AS (SELECT a.value AS record, b.value AS related, count(*) AS together
          FROM cited AS a JOIN cited AS b ON a.key = b.key AND a.value <> b.value GROUP BY ALL HAVING count(*) >= {LEAST_TOGETHER}),
s AS (SELECT record, related, together, round(together / sqrt(CAST(a.n AS DOUBLE) * b.n), 6) AS strength
      FROM pairs JOIN n AS a ON record = a.value JOIN n AS b ON related = b.value)
SELECT record, CAST(row_number() OVER (PARTITION BY record ORDER BY strength DESC, related) AS INTEGER) AS position,
       related, together, strength
FROM s QUALIFY position <= {TOP_K}"""
