"""Building blocks of the DuckDB reference SQL that the query tests compare against.

The queries' expected results are restated here as plain SQL over the same
Parquet tables (registered as views under their table names), written
independently of the Spark code. DuckDB lower-cases with simple case mapping
only, so the two special cases of full mapping are spelled out: dotted capital
I becomes i plus U+0307, and a capital sigma that ends a word becomes final
sigma.
"""

from __future__ import annotations

# The 32 ASCII punctuation characters as RE2 ranges: ! to /, : to @, [ to `, { to ~.
PUNCT_RE = r"[!-/:-@\[-`{-~]"
# Token characters: anything but space, tab, LF, CR and form feed.
TOKEN_RE = r"[^ \t\n\r\f]+"
# A capital sigma preceded by a cased letter (and combining marks) and not
# followed by a cased letter or combining mark.
FINAL_SIGMA_RE = r"(\p{Lu}|\p{Ll}|\p{Lt})(\p{Mn}*)Σ([^\p{Lu}\p{Ll}\p{Lt}\p{Mn}]|$)"


def normalize_sql(expr: str) -> str:
    """Delete ASCII punctuation, then lower-case with full Unicode mapping."""
    stripped = f"regexp_replace({expr}, '{PUNCT_RE}', '', 'g')"
    dotted = f"replace({stripped}, 'İ', 'i' || chr(775))"
    final = f"regexp_replace({dotted}, '{FINAL_SIGMA_RE}', '\\1\\2ς\\3', 'g')"
    return f"lower({final})"


def tokens_sql(expr: str) -> str:
    return f"regexp_extract_all({expr}, '{TOKEN_RE}')"


# text_lines with each file's byte-order mark removed.
CLEAN_TEXT_LINES = """
clean AS (
  SELECT line_id, file_path, byte_offset, loaded_at,
         CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM text_lines
)"""

# One row per raw token of the clean lines.
RAW_WORDS = CLEAN_TEXT_LINES + f""",
raw_toks AS (SELECT line_id, file_path, {tokens_sql('line')} AS t FROM clean),
words AS (SELECT line_id, file_path, unnest(t) AS word FROM raw_toks)"""

# One row per normalized bigram occurrence of the clean lines.
NORMALIZED_BIGRAMS = CLEAN_TEXT_LINES + f""",
norm_toks AS (SELECT line_id, file_path, {tokens_sql(normalize_sql('line'))} AS t FROM clean),
norm_pairs AS (SELECT line_id, file_path, t, unnest(range(1, len(t))) AS i FROM norm_toks),
bigrams AS (SELECT line_id, file_path, i AS bigram_no, t[i] || ' ' || t[i + 1] AS bigram FROM norm_pairs)"""

# record_lines parsed at the first tab, with line 1's byte-order mark removed.
PARSED_RECORDS = """
rec_clean AS (
  SELECT record_id, file_path, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM record_lines
),
records AS (
  SELECT record_id, file_path, line_no,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
  FROM rec_clean
)"""

# The seeded sample (seed 7, fraction 0.15, cap 5,600,000), split points and ranges.
SAMPLE_AND_RANGES = PARSED_RECORDS + """,
hashed AS (
  SELECT record_id, key, value,
         ('0x' || substr(md5('7:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT AS h
  FROM records
),
sample AS (
  SELECT record_id, key, h FROM hashed
  WHERE h < 0.15 * 4294967296
  ORDER BY h, record_id LIMIT 5600000
),
numbered_sample AS (
  SELECT key, row_number() OVER (ORDER BY key) - 1 AS idx, count(*) OVER () AS n FROM sample
),
picks AS (
  SELECT DISTINCT key FROM numbered_sample, range(1, 10) r(i)
  WHERE idx = least(n - 1, (2 * n * i + 10) // 20)
),
split_points AS (
  SELECT CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS boundary_no, key AS lower_bound FROM picks
),
ranged AS (
  SELECT r.record_id, r.key, r.value,
         CAST((SELECT count(*) FROM split_points s WHERE s.lower_bound <= r.key) AS INTEGER) AS range_id
  FROM records r
)"""


def first_char_bucket_sql(expr: str) -> str:
    """Bucket 0-9 of the first character of the lower-cased key, or -1."""
    first = f"substr(lower(replace({expr}, 'İ', 'i')), 1, 1)"
    ranges = [("0", "3"), ("4", "6"), ("7", "9"), ("a", "c"), ("d", "g"),
              ("h", "k"), ("l", "p"), ("q", "t"), ("u", "x"), ("y", "z")]
    whens = " ".join(
        f"WHEN {first} BETWEEN '{lo}' AND '{hi}' THEN {i}" for i, (lo, hi) in enumerate(ranges)
    )
    return f"CAST(CASE {whens} ELSE -1 END AS INTEGER)"


def saved_lines_sql(table: str) -> str:
    """Saved count lines of `table` with their term, count text and problem."""
    return f"""
saved AS (
  SELECT file_path, line_no, line,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS term,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE NULL END AS rest
  FROM {table}
),
checked AS (
  SELECT *,
    CASE WHEN rest IS NULL THEN 'no_tab'
         WHEN NOT regexp_full_match(rest, '-?[0-9]+') THEN 'not_integer'
         WHEN TRY_CAST(rest AS BIGINT) IS NULL THEN 'out_of_range'
         ELSE NULL END AS problem
  FROM saved
),
valid AS (SELECT file_path, line_no, term, CAST(rest AS BIGINT) AS count FROM checked WHERE problem IS NULL)"""


# The message feed reduced to each message's earliest delivery.
FEED_FIRST = """
ranked_feed AS (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrival_ts) AS rn,
         count(*) OVER (PARTITION BY msg_id) AS copies
  FROM line_feed
),
firsts AS (
  SELECT msg_id, channel, event_ts, arrival_ts, line, copies,
         epoch_us(arrival_ts) - epoch_us(event_ts) AS delay_us
  FROM ranked_feed WHERE rn = 1
),
on_time AS (
  SELECT *, date_trunc('hour', timezone('UTC', event_ts)) AS window_start FROM firsts WHERE delay_us <= 7200000000
)"""
