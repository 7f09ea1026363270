"""Jobs that find out something about a corpus: collocations, keywords, misspellings, a search index, and an audit of saved runs.

Each takes a tables folder and an output folder, which must not exist, writes its
result there as a Parquet table and returns that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.functions.records import count_problem, count_value, key_of
from lexicount.functions.text import normalize
from lexicount.operators.counts import bigram_count, word_count
from lexicount.operators.ranking import by_count_desc, top_k_per_group, written_in_order
from lexicount.plans.reference_sql import CLEAN_TEXT_LINES as _CLEAN
from lexicount.plans.reference_sql import NORMALIZED_BIGRAMS as _BIGRAMS
from lexicount.plans.reference_sql import RAW_WORDS as _WORDS
from lexicount.plans.reference_sql import normalize_sql, saved_lines_sql, tokens_sql
from lexicount.sources.sinks import write_table
from lexicount.sources.tables import saved_count_lines, text_lines

TOP_K = 10
# A log-likelihood ratio that chance reaches once in a thousand pairs.
SIGNIFICANT = 10.83
# Text of a file, and of a partition, whose words are indexed together.
PART_BYTES = 4 << 20


# ------------------------------------------------------------- collocations


def _cell(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's share of a log-likelihood ratio; an empty cell has none."""
    return F.when(observed > 0, observed * F.ln(observed * total / (row * column))).otherwise(F.lit(0.0))


def collocations(bigrams: DataFrame, least: float = SIGNIFICANT) -> DataFrame:
    """Word pairs that stand together more often than chance: bigram, count, first_count, second_count, score.

    `bigrams` has bigram (two words and a space) and count. The score is the
    log-likelihood ratio of the pair's words being independent. A word's pairs are
    summed up before they are joined to its total, and the totals are a table of the
    vocabulary, so a word in a third of all pairs is one row on that side.
    """
    pairs = bigrams.select(
        "bigram", "count", F.substring_index("bigram", " ", 1).alias("first"), F.substring_index("bigram", " ", -1).alias("second")
    )
    firsts, seconds = (pairs.groupBy(word).agg(F.sum("count").alias(f"{word}_count")) for word in ("first", "second"))
    total = pairs.agg(F.sum("count").cast("double")).scalar()
    n, both, first, second = total, *(F.col(c).cast("double") for c in ("count", "first_count", "second_count"))
    score = 2 * (
        _cell(both, first, second, n) + _cell(first - both, first, n - second, n)
        + _cell(second - both, n - first, second, n) + _cell(n - first - second + both, n - first, n - second, n)
    )
    scored = pairs.join(firsts, "first").join(seconds, "second").withColumn("score", score)
    return scored.where((F.col("score") >= least) & (both > first * second / n)).select(
        "bigram", "count", "first_count", "second_count", "score"
    )


def bigram_collocations_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Collocations of the corpus, from normalized bigrams."""
    counts = write_table(bigram_count(text_lines(spark, folder)), None, "bigram-counts")  # read four times
    return write_table(collocations(counts), out, "collocations")


BIGRAM_COLLOCATIONS_SQL = f"""WITH {_BIGRAMS},
c AS (SELECT bigram, split_part(bigram, ' ', 1) AS a, split_part(bigram, ' ', 2) AS b, count(*) AS count FROM bigrams GROUP BY ALL),
t AS (SELECT bigram, count, CAST(sum(count) OVER (PARTITION BY a) AS BIGINT) AS first_count,
             CAST(sum(count) OVER (PARTITION BY b) AS BIGINT) AS second_count, CAST(sum(count) OVER () AS DOUBLE) AS n FROM c),
cells AS (SELECT *, unnest([
    {{'o': count, 'r': first_count, 'c': second_count}}, {{'o': first_count - count, 'r': first_count, 'c': n - second_count}},
    {{'o': second_count - count, 'r': n - first_count, 'c': second_count}},
    {{'o': n - first_count - second_count + count, 'r': n - first_count, 'c': n - second_count}}]) AS x FROM t)
SELECT bigram, count, first_count, second_count,
       2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o * n / (CAST(x.r AS DOUBLE) * x.c)) ELSE 0 END) AS score
FROM cells WHERE count > CAST(first_count AS DOUBLE) * second_count / n GROUP BY ALL HAVING score >= {SIGNIFICANT}"""


# ----------------------------------------------------------------- keywords


def keywords(lines: DataFrame, by: str = "file_path", line: str = "line", k: int = TOP_K) -> DataFrame:
    """The k words that set each group of lines apart from the others: by, position, word, count, files, score.

    A word's score in a group is its count times the logarithm of how rare it is
    among groups, so a word found in all of them never counts. `files` is the
    number of groups that hold it.
    """
    counts = word_count(lines.select(by, normalize(line).alias("_line")), "_line", by=by)
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    groups = counts.agg(F.count_distinct(by)).scalar()
    scored = counts.join(holding, "word").withColumn("score", F.round(F.col("count") * F.ln(groups / F.col("files")), 6))
    return top_k_per_group(scored.where("score > 0"), by, [F.desc("score"), "word"], k).select(
        by, "position", "word", "count", "files", "score"
    )


def file_keywords_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ten keywords of every source file."""
    return write_table(keywords(text_lines(spark, folder)), out, "file-keywords")


_NORMAL_WORDS = f"""{_CLEAN},
normal AS (SELECT file_path, byte_offset, loaded_at, line_id, unnest({tokens_sql(normalize_sql('line'))}) AS word FROM clean)"""

FILE_KEYWORDS_SQL = f"""WITH {_NORMAL_WORDS},
c AS (SELECT file_path, word, count(*) AS count FROM normal GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS files, (SELECT count(DISTINCT file_path) FROM c) AS f FROM c),
r AS (SELECT file_path, word, count, files, round(count * ln(f / files), 6) AS score FROM s)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS INTEGER) AS position,
       word, count, files, score
FROM r WHERE score > 0 QUALIFY position <= 10"""


def top_words_per_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent raw words of the files loaded on each day (UTC): load_day, position, word, count."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    counts = word_count(text_lines(spark, folder).withColumn("load_day", day), by="load_day")
    return top_k_per_group(counts, "load_day", by_count_desc("count", "word"), TOP_K).select(
        "load_day", "position", "word", "count"
    )


TOP_WORDS_PER_LOAD_DAY_SQL = f"""WITH {_WORDS},
c AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, word, count(*) AS count
      FROM words JOIN text_lines USING (line_id) GROUP BY ALL)
SELECT load_day, CAST(row_number() OVER (PARTITION BY load_day ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM c QUALIFY position <= 10"""


# ------------------------------------------------------------- misspellings

# How many times more frequent a correction is, and the characters of the shortest word that gets one.
MORE_FREQUENT = 100
SHORTEST = 4


def _shortened(words: DataFrame) -> DataFrame:
    """Each word whole (place 0) and without the character at each place: rest, word, count, place, cut."""
    word, place = F.col("word"), F.col("place")
    places = words.withColumn("place", F.explode(F.sequence(F.lit(0), F.char_length("word"))))
    left, right = word.substr(F.lit(1), place - 1), word.substr(place + 1, F.char_length("word"))
    return places.select(
        F.when(place == 0, word).otherwise(F.concat(left, right)).alias("rest"), "word", "count", "place",
        word.substr(place, F.lit(1)).alias("cut"),
    )


def spelling_corrections(counts: DataFrame, factor: int = MORE_FREQUENT, shortest: int = SHORTEST) -> DataFrame:
    """Words one slip away from a far more frequent one: word, count, correction, correction_count.

    A slip inserts, deletes or replaces one character, or swaps two adjacent
    ones. Two such words become equal when each loses at most one character, so
    they meet in a join on what is left, and words are never compared in pairs.
    Only words that are frequent enough to correct others, and words not longer
    than those allow, are shortened. Of several corrections the most frequent
    one counts, then the bytewise smallest.
    """
    length = F.char_length("word")
    frequent = counts.where(F.col("count") >= factor)
    longest = frequent.agg(F.max(length)).scalar()
    rare = _shortened(counts.where((length >= shortest) & (length <= longest + 1)))
    fixes = _shortened(frequent).withColumnsRenamed({c: f"fix_{c}" for c in ("word", "count", "place", "cut")})
    one_longer = (F.col("place") == 0) != (F.col("fix_place") == 0)
    replaced = (F.col("place") > 0) & (F.col("place") == F.col("fix_place"))
    swapped = (F.least("place", "fix_place") > 0) & (F.abs(F.col("place") - F.col("fix_place")) == 1) & (F.col("cut") == F.col("fix_cut"))
    near = rare.join(fixes, "rest").where((F.col("fix_count") >= factor * F.col("count")) & (one_longer | replaced | swapped))
    best = near.groupBy("word", "count").agg(F.min(F.struct((-F.col("fix_count")).alias("order"), "fix_word")).alias("best"))
    return best.select("word", "count", F.col("best.fix_word").alias("correction"), (-F.col("best.order")).alias("correction_count"))


def spelling_corrections_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Probable misspellings among the normalized words of the corpus."""
    lines = text_lines(spark, folder).select(normalize("line").alias("line"))
    counts = write_table(word_count(lines), None, "word-counts")  # read three times
    return write_table(spelling_corrections(counts), out, "spelling-corrections")


# ------------------------------------------------------------- search index


def latest_lines(lines: DataFrame) -> DataFrame:
    """The lines of each file's latest load: file_path, part, byte_offset, line. Of repeated offsets the newest row counts.

    A `part` is a stretch of a file. Its lines lie in one partition, and partitions
    stay small, since an index has far more rows than the lines.
    """
    loads = lines.groupBy("file_path", "loaded_at").agg(F.sum(F.octet_length("line")).alias("bytes"))
    # Written, so that its size is known: a small table reaches the tasks whole, and no line is shuffled for it.
    loads = write_table(loads.withColumn("latest", F.max("loaded_at").over(Window.partitionBy("file_path"))), None, "loads")
    partitions = 1 + (loads.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES
    older = loads.where("loaded_at < latest").select("file_path", "loaded_at")
    current = lines.where("file_path IS NOT NULL AND loaded_at IS NOT NULL").join(older, ["file_path", "loaded_at"], "left_anti")
    placed = current.withColumn("part", F.floor(F.col("byte_offset") / PART_BYTES)).repartition(partitions, "file_path", "part")
    return placed.groupBy("file_path", "part", "byte_offset").agg(F.max(F.struct("line_id", "line")).alias("row")).select(
        "file_path", "part", "byte_offset", "row.line"
    )


def inverted_index(lines: DataFrame) -> DataFrame:
    """word, file_path, count, offsets: where each normalized word stands in each part of a file.

    Words are counted by line first, so a word that fills a file is one row for
    each of its lines when it is collected.
    """
    place = ["file_path", "part"]
    normal = lines.select(*place, "byte_offset", normalize("line").alias("_line"))
    by_line = word_count(normal, "_line", by=[*place, "byte_offset"])
    return by_line.groupBy(*place, "word").agg(
        F.sum("count").alias("count"), F.collect_list("byte_offset").alias("offsets")
    ).select("word", "file_path", "count", "offsets")


def inverted_index_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the index of the files as last read, sorted by word, so that a look-up reads few row groups."""
    # Written first: a range sort reads its input twice.
    parts = write_table(inverted_index(latest_lines(text_lines(spark, folder))), None, "index-parts")
    index = parts.repartitionByRange("word", "file_path").groupBy("word", "file_path").agg(
        F.sum("count").alias("count"), F.sort_array(F.flatten(F.collect_list("offsets"))).alias("offsets")
    )
    return write_table(index.sortWithinPartitions("word", "file_path"), out, "inverted-index")


def find_words(spark: SparkSession, index: str, *words: str) -> DataFrame:
    """The rows of a written index for some words, however they are written: case and punctuation don't matter."""
    wanted = [row[0] for row in spark.createDataFrame([(w,) for w in words], "w string").select(normalize("w")).collect()]
    return spark.read.parquet(index).where(F.col("word").isin(wanted))


# Compares each word with every far more frequent one, character by character.
SPELLING_CORRECTIONS_SQL = f"""WITH {_NORMAL_WORDS},
c AS MATERIALIZED (SELECT word, count(*) AS count, length(word) AS n FROM normal GROUP BY word)
SELECT a.word, a.count, b.word AS correction, b.count AS correction_count
FROM c AS a JOIN c AS b ON b.count >= {MORE_FREQUENT} * a.count AND abs(a.n - b.n) <= 1
WHERE a.n >= {SHORTEST} AND len(list_filter(range(0, a.n + 1), lambda i: left(a.word, i) = left(b.word, i) AND (
    substr(a.word, i + 2) = substr(b.word, i + 2) OR substr(a.word, i + 1) = substr(b.word, i + 2)
    OR substr(a.word, i + 2) = substr(b.word, i + 1)
    OR (substr(a.word, i + 3) = substr(b.word, i + 3) AND substr(a.word, i + 1, 1) = substr(b.word, i + 2, 1)
        AND substr(a.word, i + 2, 1) = substr(b.word, i + 1, 1))))) > 0
QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.count DESC, b.word) = 1"""


INVERTED_INDEX_SQL = f"""WITH {_NORMAL_WORDS},
latest AS (SELECT line_id FROM (SELECT *, max(loaded_at) OVER (PARTITION BY file_path) AS newest FROM clean) WHERE loaded_at = newest
           QUALIFY row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY line_id DESC) = 1)
SELECT word, file_path, count(*) AS count, list_sort(list(DISTINCT byte_offset)) AS offsets
FROM normal JOIN latest USING (line_id) GROUP BY word, file_path"""


# ------------------------------------------------------ audit of saved runs

# Name endings of the files that a complete run leaves.
RUN_FILES = {"word": ("00000", "00001"), "bigram": ("00000",)}


def _unordered(valid: DataFrame) -> DataFrame:
    """Lines of each file whose term isn't greater than the one before: file_path, unordered_lines.

    Lines are sorted over the cluster. Each written part compares its own
    neighbours, and its first line with the last one of the part before, so a
    long file is checked by many tasks.
    """
    lines = written_in_order(valid.select("file_path", "line_no", "term"), ["file_path", "line_no"], "audited-lines")
    line = F.struct("file_path", "term")
    last = lines.groupBy("_part").agg(F.max_by(line, "_row").alias("last"))
    before = last.select("_part", F.lag("last").over(Window.orderBy("_part")).alias("carried"))  # one row for each file
    compared = lines.join(F.broadcast(before), "_part").withColumn(
        "before", F.coalesce(F.lag(line).over(Window.partitionBy("_part").orderBy("_row")), "carried")
    )
    return compared.where("before.file_path = file_path AND term <= before.term").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("unordered_lines")
    )


def audit_runs(lines: DataFrame, endings: tuple[str, ...]) -> DataFrame:
    """Check saved count runs as wholes: run, missing_files, invalid_lines, negative_lines, unordered_lines, split_terms, sound.

    A run is a folder. Its files are told by the endings of their names; each
    must have lines, valid ones in ascending order, and no term in two files.
    """
    run = F.regexp_replace("file_path", "/[^/]*$", "")
    checked = lines.select(
        "file_path", "line_no", run.alias("run"), count_problem("line").isNotNull().alias("bad"),
        key_of("line").alias("term"), count_value("line").alias("count"),
    )
    valid = checked.where("NOT bad")
    missing = sum((1 - F.max(F.col("file_path").endswith(e).cast("bigint")) for e in endings), F.lit(0).cast("bigint"))
    whole = checked.groupBy("run").agg(
        missing.alias("missing_files"), F.count_if("bad").alias("invalid_lines"), F.count_if(F.col("count") < 0).alias("negative_lines")
    )
    unordered = _unordered(valid).groupBy(run.alias("run")).agg(F.sum("unordered_lines").alias("unordered_lines"))
    split = valid.groupBy("run", "term").agg((F.min("file_path") < F.max("file_path")).alias("split"))
    split = split.groupBy("run").agg(F.count_if("split").alias("split_terms"))
    found = whole.join(unordered, "run", "left").join(split, "run", "left").na.fill(0)
    faults = ["missing_files", "invalid_lines", "negative_lines", "unordered_lines", "split_terms"]
    return found.select("run", *faults, (F.greatest(*faults) == 0).alias("sound"))


def saved_runs_audit_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit of all saved word and bigram runs, with their source ('word' or 'bigram')."""
    word, bigram = (
        audit_runs(saved_count_lines(spark, folder, kind), endings).select(F.lit(kind).alias("source"), "*")
        for kind, endings in RUN_FILES.items()
    )
    return write_table(word.unionByName(bigram), out, "runs-audit")


def _audit_sql(kind: str) -> str:
    missing = " + ".join(f"1 - max(CAST(file_path LIKE '%{e}' AS INTEGER))" for e in RUN_FILES[kind])
    return f"""(WITH {saved_lines_sql(kind + '_count_lines')},
ordered AS (SELECT *, lag(term) OVER (PARTITION BY file_path ORDER BY line_no) AS before FROM valid),
whole AS (SELECT regexp_replace(file_path, '/[^/]*$', '') AS run, {missing} AS missing_files, count(problem) AS invalid_lines
          FROM checked GROUP BY 1),
lines AS (SELECT regexp_replace(file_path, '/[^/]*$', '') AS run, count(*) FILTER (count < 0) AS negative_lines,
                 count(*) FILTER (term <= before) AS unordered_lines FROM ordered GROUP BY 1),
terms AS (SELECT regexp_replace(file_path, '/[^/]*$', '') AS run, term FROM valid GROUP BY ALL HAVING count(DISTINCT file_path) > 1),
split AS (SELECT run, count(*) AS split_terms FROM terms GROUP BY 1)
SELECT '{kind}' AS source, run, missing_files, invalid_lines, coalesce(negative_lines, 0) AS negative_lines,
       coalesce(unordered_lines, 0) AS unordered_lines, coalesce(split_terms, 0) AS split_terms
FROM whole LEFT JOIN lines USING (run) LEFT JOIN split USING (run))"""


SAVED_RUNS_AUDIT_SQL = f"""SELECT *, missing_files + invalid_lines + negative_lines + unordered_lines + split_terms = 0 AS sound
FROM ({_audit_sql('word')} UNION ALL {_audit_sql('bigram')})"""
