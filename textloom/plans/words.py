"""Word-frequency jobs: counts, top-k lists, rankings and per-file statistics.

Every job reads the corpus tables of ``data_dir`` and cleans text the same
way: lowercase, split on white space, drop the words of the ``english`` stop
list.  Counting needs no line numbers, so these jobs read each stored row
once, keep the current revision, and explode its tokens straight into a
map-side-combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.functions.text import (
    NON_WORD, code_point_length, drop_first_token, is_marker, lowercase, tokenize, utc_day,
)
from textloom.operators.frequency import (
    by_frequency, count_words, global_rank, rank_words, top_k_per_group, top_k_report,
)
from textloom.operators.vocabulary import split_words
from textloom.plans.corpus import CORPUS_SQL, Corpus
from textloom.sources.stopwords import stop_words_frame


# --- whole-corpus counts -------------------------------------------------

def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n``: occurrences of every clean token over all files."""
    return count_words(Corpus(spark, data_dir).clean_words(keep=()))


def top_words_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """``k, rank, word, n``: the 20 and the 10 most frequent clean tokens."""
    return top_k_report(word_counts(spark, data_dir), (20, 10))


def rank_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n, rank``: every word in descending frequency order, saved by rank."""
    corpus = Corpus(spark, data_dir)
    ranked = rank_words(count_words(corpus.clean_words(keep=())))
    return corpus.save(ranked, "rank_all_words", order=["rank"])


def labelled_clean_lines(corpus: Corpus) -> DataFrame:
    """Clean tokens of each physical line of labelled files: ``file_id, clean``."""
    pieces = corpus.clean_pieces(keep=("file_id",))
    return pieces.join(corpus.labelled_ids(), "file_id", "left_semi")


def labelled_words(corpus: Corpus) -> DataFrame:
    """Clean tokens of labelled files after each surviving line's first token."""
    lines = labelled_clean_lines(corpus).where(F.size("clean") > 0)
    return lines.select("file_id", F.explode(drop_first_token("clean")).alias("word"))


def labelled_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n`` over labelled files with each line's leading label removed."""
    return count_words(labelled_words(Corpus(spark, data_dir)))


def top_words_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """``k, rank, word, n``: top 20 and top 10 of the labelled word counts."""
    return top_k_report(labelled_word_counts(spark, data_dir), (20, 10))


def rank_labelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, n, rank`` for labelled files, labels stripped, saved by rank."""
    corpus = Corpus(spark, data_dir)
    ranked = rank_words(count_words(labelled_words(corpus)))
    return corpus.save(ranked, "rank_labelled_words", order=["rank"])


# --- per-file counts ---------------------------------------------------

def file_word_counts(corpus: Corpus) -> DataFrame:
    """``file_id, word, n`` from a corpus."""
    return count_words(corpus.clean_words(keep=("file_id",)), by=("file_id",))


def word_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, word, n``: occurrences of each clean token within each file."""
    return file_word_counts(Corpus(spark, data_dir))


def top_k_words_per_file(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``file_id, rank, word, n``: the k most frequent words of every file."""
    counts = file_word_counts(Corpus(spark, data_dir))
    return top_k_per_group(counts, ["file_id"], k).select("file_id", "rank", "word", "n")


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, df``: the number of files containing each word."""
    counts = file_word_counts(Corpus(spark, data_dir))
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def tf_idf_frame(corpus: Corpus) -> DataFrame:
    """``file_id, word, n, tf, idf, tf_idf`` with natural-log idf."""
    counts = file_word_counts(corpus)
    totals = counts.groupBy("file_id").agg(F.sum("n").alias("total"))
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_files = totals.select(F.count(F.lit(1))).scalar()
    scored = counts.join(totals, "file_id").join(df, "word")
    return scored.select(
        "file_id", "word", "n",
        (F.col("n") / F.col("total")).alias("tf"),
        F.log(n_files / F.col("df")).alias("idf"),
    ).withColumn("tf_idf", F.col("tf") * F.col("idf"))


def tf_idf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, word, tf, idf, tf_idf`` for every word of every file."""
    return tf_idf_frame(Corpus(spark, data_dir)).select("file_id", "word", "tf", "idf", "tf_idf")


def top_tfidf_terms_per_file(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``file_id, rank, word, tf_idf``: the k highest-scoring non-marker words per file.

    Scores that differ by less than about 1e-12 of their size are ties, which
    go to the word first in code-point order.
    """
    scores = tf_idf_frame(Corpus(spark, data_dir))
    scores = scores.where((F.col("tf_idf") > 0) & ~is_marker("word"))
    order = [F.round(F.log("tf_idf"), 12).desc(), F.col("word").asc()]
    return top_k_per_group(scores, ["file_id"], k, order).select("file_id", "rank", "word", "tf_idf")


# The stop list of each declared language.
STOP_LISTS = {"en": "english", "de": "german", "es": "spanish", "fr": "french"}


def top_words_per_file_language(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``lang, rank, word, n``: each declared language's most frequent words outside its own stop list."""
    corpus = Corpus(spark, data_dir)
    languages = corpus.layouts().where(F.col("lang").isin(*STOP_LISTS)).select("file_id", "lang")
    rows = corpus.current_rows().where(F.col("line").isNotNull()).join(languages, "file_id")
    counts = count_words(rows.select("lang", F.explode(tokenize(lowercase("line"))).alias("word")), by=("lang",))
    names = F.create_map(*[F.lit(v) for pair in STOP_LISTS.items() for v in pair])
    stop = stop_words_frame(spark, data_dir).withColumnRenamed("word", "stop_word")
    kept = counts.join(stop, (names[F.col("lang")] == F.col("list_name")) & (F.col("word") == F.col("stop_word")),
                       "left_anti")
    return top_k_per_group(kept, ["lang"], k).select("lang", "rank", "word", "n")


def word_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lang, word, n``: counts per declared (trimmed, lowercased) file language."""
    corpus = Corpus(spark, data_dir)
    per_file = file_word_counts(corpus)
    langs = corpus.layouts().select("file_id", "lang")
    joined = per_file.join(langs, "file_id", "left")
    return joined.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def vocabulary_richness_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, n_tokens, n_types, ttr, n_hapax`` of the clean text."""
    counts = file_word_counts(Corpus(spark, data_dir))
    stats = counts.groupBy("file_id").agg(
        F.sum("n").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_types"),
        F.count(F.when(F.col("n") == 1, 1)).alias("n_hapax"))
    return stats.select("file_id", "n_tokens", "n_types",
                        (F.col("n_types") / F.col("n_tokens")).alias("ttr"), "n_hapax")


def top_words_per_genre(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``genre, rank, word, n``: the k most frequent words of each labelled genre."""
    corpus = Corpus(spark, data_dir)
    genres = latest_genres(corpus.table("doc_labels"))
    counts = file_word_counts(corpus).join(genres, "file_id")
    per_genre = counts.groupBy("genre", "word").agg(F.sum("n").alias("n"))
    return top_k_per_group(per_genre, ["genre"], k).select("genre", "rank", "word", "n")


def latest_genres(labels: DataFrame) -> DataFrame:
    """``file_id, genre``: each file's latest non-null label; ties take the smallest genre."""
    labelled = labels.where(F.col("genre").isNotNull())
    w = Window.partitionBy("file_id").orderBy(F.col("labelled_at").desc(), F.col("genre").asc())
    return labelled.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("file_id", "genre")


# --- by load day ----------------------------------------------------------

def daily_counts(corpus: Corpus) -> DataFrame:
    """``day, word, n``: counts per UTC day of each row's first delivery."""
    words = corpus.clean_words(keep=("loaded_at",))
    return count_words(words.select(utc_day("loaded_at").alias("day"), "word"), by=("day",))


def daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, word, n``: word frequencies per load day of the lines."""
    return daily_counts(Corpus(spark, data_dir))


def new_words_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, first_day, n_first_day``: the first load day of every word."""
    first = daily_counts(Corpus(spark, data_dir)).groupBy("word").agg(
        F.min(F.struct("day", "n")).alias("first"))
    return first.select("word", F.col("first.day").alias("first_day"),
                        F.col("first.n").alias("n_first_day"))


def split_joined_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, parts``: words written with a hyphen or other joint inside, without it and cut into known words.

    Known words are all that are written without a joint, stop words included.
    """
    corpus = Corpus(spark, data_dir)
    tokens = corpus.current_rows().select(F.explode(tokenize("line")).alias("token"))
    inner = F.regexp_replace("token", rf"\A{NON_WORD}|{NON_WORD}\z", "")
    plain = F.regexp_replace("inner", NON_WORD, "")
    words = tokens.select(inner.alias("inner")).where("inner != ''").select(
        lowercase(plain).alias("word"), (plain != F.col("inner")).alias("joined")).groupBy("joined", "word").agg(
        F.count(F.lit(1)).alias("n"))
    words = corpus.save(words, "joined_and_known_words")
    return split_words(words.where("joined").select("word"), words.where("not joined").select("word", "n"))


def word_rank_shift(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """``word, rank_q1, n_q1, rank_q2, n_q2`` for words in the top of either quarter."""
    import datetime as dt

    daily = daily_counts(Corpus(spark, data_dir))
    periods = {
        "q1": (dt.date(2026, 1, 1), dt.date(2026, 3, 31)),
        "q2": (dt.date(2026, 4, 1), dt.date(2026, 6, 30)),
    }
    ranked = {}
    for name, (start, end) in periods.items():
        counts = daily.where(F.col("day").between(F.lit(start), F.lit(end))).groupBy("word").agg(
            F.sum("n").alias("n"))
        ranked[name] = global_rank(counts, by_frequency()).select(
            "word", F.col("rank").alias(f"rank_{name}"), F.col("n").alias(f"n_{name}"))
    q1, q2 = ranked["q1"], ranked["q2"]
    both = q1.join(q2, "word", "full_outer")
    keep = (F.col("rank_q1") <= top) | (F.col("rank_q2") <= top)
    return both.where(keep).select("word", "rank_q1", "n_q1", "rank_q2", "n_q2")


# --- word shapes ------------------------------------------------------------

def hapax_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, file_id, line_idx``: words occurring once in the corpus, and where."""
    corpus = Corpus(spark, data_dir)
    lines = corpus.surviving_lines()
    words = lines.select("file_id", "line_idx", F.explode("clean").alias("word"))
    grouped = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("file_id", "line_idx")).alias("at"))
    return grouped.where(F.col("n") == 1).select("word", "at.file_id", "at.line_idx")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``length, n_tokens, n_words``: token occurrences and distinct tokens per length."""
    counts = word_counts(spark, data_dir)
    return counts.groupBy(code_point_length("word").cast("int").alias("length")).agg(
        F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_words"))


def character_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ch, n``: occurrences of every code point in the clean tokens.

    Distinct words are counted first, so each word is split into characters
    once and its characters are weighted by its count.
    """
    counts = word_counts(spark, data_dir)
    chars = counts.select(F.explode(F.split("word", "")).alias("ch"), "n")
    return chars.groupBy("ch").agg(F.sum("n").alias("n"))


def zipf_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_words, slope, intercept, r2``: least-squares fit of ln(n) on ln(rank)."""
    corpus = Corpus(spark, data_dir)
    ranked = rank_words(count_words(corpus.clean_words(keep=())))
    xy = ranked.select(F.log(F.col("rank").cast("double")).alias("x"),
                       F.log(F.col("n").cast("double")).alias("y"))
    fit = xy.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.covar_pop("x", "y").alias("sxy"), F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    enough = F.col("n_words") >= 2
    slope = F.when(enough, F.col("sxy") / F.col("sxx"))
    return fit.select(
        "n_words",
        slope.alias("slope"),
        F.when(enough, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(enough & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"))


def stopword_share_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, list_name, n_tokens, n_stop, share`` for every stop list, also one without usable words."""
    from textloom.functions.text import lowercase, tokenize
    from textloom.sources.stopwords import stop_words_frame

    corpus = Corpus(spark, data_dir)
    current = corpus.current_rows().where(F.col("line").isNotNull())
    tokens = current.select("file_id", F.explode_outer(tokenize(lowercase("line"))).alias("word"))
    per_word = tokens.groupBy("file_id", "word").agg(F.count("word").alias("n"))
    totals = per_word.groupBy("file_id").agg(F.sum("n").alias("n_tokens"))
    lists = stop_words_frame(spark, data_dir)
    stop_hits = per_word.join(F.broadcast(lists), "word").groupBy("file_id", "list_name").agg(
        F.sum("n").alias("n_stop"))
    named = corpus.table("stop_lists").where("list_name is not null").select("list_name").distinct()
    names = sorted(r.list_name for r in named.collect())
    grid = totals.select("file_id", "n_tokens",
                         F.explode(F.array(*[F.lit(n) for n in names])).alias("list_name"))
    out = grid.join(stop_hits, ["file_id", "list_name"], "left").fillna(0, ["n_stop"])
    return out.select(
        "file_id", "list_name", "n_tokens", "n_stop",
        F.when(F.col("n_tokens") > 0, F.col("n_stop") / F.col("n_tokens")).alias("share"))


# --- approximate statistics ---------------------------------------------------

def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """``scope, lang, n_words``: HyperLogLog++ distinct-word estimates, overall and per language."""
    corpus = Corpus(spark, data_dir)
    words = corpus.clean_words(keep=("file_id",))
    langs = corpus.layouts().select("file_id", "lang")
    tagged = words.join(langs, "file_id", "left")
    rolled = tagged.rollup("lang").agg(
        F.approx_count_distinct("word", rsd).alias("n_words"), F.grouping_id().alias("_g"))
    return rolled.select(
        F.when(F.col("_g") == 1, "all").otherwise("lang").alias("scope"),
        F.when(F.col("_g") == 0, F.col("lang")).alias("lang"),
        F.col("n_words").cast("long"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """``word, n_est``: words making up at least ``share`` of all clean tokens.

    Counts are combined map-side and are exact, which is within any stated
    error; the threshold is a scalar subquery over the same counts.
    """
    counts = word_counts(spark, data_dir)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select("word", F.col("n").alias("n_est"))


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``q, length``: approximate quantiles of line length in code points."""
    qs = [0.5, 0.9, 0.99, 0.999]
    lines = Corpus(spark, data_dir).lines()
    lengths = lines.select(code_point_length("line").alias("len"))
    approx = lengths.agg(F.percentile_approx("len", qs, 10_000).alias("v"))
    return approx.select(F.posexplode("v").alias("i", "length")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length").cast("long"))


# Reference SQL (DuckDB) for the jobs above, over the corpus WITH-list.
WORD_COUNTS_SQL = CORPUS_SQL + """
SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word
"""

TOP_WORDS_PLAIN_SQL = CORPUS_SQL + """,
counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word),
ranked AS (SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS r FROM counts)
SELECT k::INT AS k, r::INT AS rank, word, n FROM ranked, (VALUES (20), (10)) ks(k) WHERE r <= k
"""

_LABELLED_WORDS_SQL = CORPUS_SQL + """,
lw AS (
  SELECT c.file_id, unnest(c.clean[2:]) AS word FROM cleaned c
  WHERE len(c.clean) > 0 AND c.file_id IN (SELECT file_id FROM labelled)),
lcounts AS (SELECT word, count(*)::BIGINT AS n FROM lw GROUP BY word)
"""

LABELLED_WORD_COUNTS_SQL = _LABELLED_WORDS_SQL + "SELECT word, n FROM lcounts"

TOP_WORDS_LABELLED_SQL = _LABELLED_WORDS_SQL + """,
ranked AS (SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS r FROM lcounts)
SELECT k::INT AS k, r::INT AS rank, word, n FROM ranked, (VALUES (20), (10)) ks(k) WHERE r <= k
"""

RANK_LABELLED_WORDS_SQL = _LABELLED_WORDS_SQL + (
    "SELECT word, n, row_number() OVER (ORDER BY n DESC, word)::BIGINT AS rank FROM lcounts")

RANK_ALL_WORDS_SQL = CORPUS_SQL + """,
counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word)::BIGINT AS rank FROM counts
"""

_FILE_COUNTS_SQL = CORPUS_SQL + """,
fc AS (SELECT file_id, word, count(*)::BIGINT AS n FROM words GROUP BY file_id, word)
"""

WORD_COUNTS_PER_FILE_SQL = _FILE_COUNTS_SQL + "SELECT file_id, word, n FROM fc"

TOP_K_WORDS_PER_FILE_SQL = _FILE_COUNTS_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY n DESC, word) AS rank FROM fc)
SELECT file_id, rank::INT AS rank, word, n FROM r WHERE rank <= 10
"""

DOCUMENT_FREQUENCY_SQL = _FILE_COUNTS_SQL + "SELECT word, count(*)::BIGINT AS df FROM fc GROUP BY word"

_TF_IDF_SQL = _FILE_COUNTS_SQL + """,
tot AS (SELECT file_id, sum(n) AS total FROM fc GROUP BY file_id),
dfs AS (SELECT word, count(*) AS df FROM fc GROUP BY word),
nf AS (SELECT count(*) AS nfiles FROM tot),
scores AS (
  SELECT fc.file_id, fc.word, fc.n / tot.total AS tf, ln(nf.nfiles / dfs.df) AS idf,
         (fc.n / tot.total) * ln(nf.nfiles / dfs.df) AS tf_idf
  FROM fc JOIN tot USING (file_id) JOIN dfs USING (word), nf)
"""

TF_IDF_SCORES_SQL = _TF_IDF_SQL + "SELECT file_id, word, tf, idf, tf_idf FROM scores"

TOP_TFIDF_TERMS_PER_FILE_SQL = _TF_IDF_SQL + r""",
r AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY tf_idf DESC, word) AS rank FROM scores
  WHERE tf_idf > 0 AND NOT regexp_full_match(word, '\p{Nd}+'))
SELECT file_id, rank::INT AS rank, word, tf_idf FROM r WHERE rank <= 5
"""

WORD_COUNTS_BY_LANGUAGE_SQL = _FILE_COUNTS_SQL + r""",
langs AS (
  SELECT file_id, nullif(lower(regexp_replace(lang, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g')), '') AS lang
  FROM text_files)
SELECT l.lang, fc.word, sum(fc.n)::BIGINT AS n FROM fc LEFT JOIN langs l USING (file_id) GROUP BY ALL
"""

VOCABULARY_RICHNESS_PER_FILE_SQL = _FILE_COUNTS_SQL + """
SELECT file_id, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_types,
       count(*) / sum(n) AS ttr, count(*) FILTER (WHERE n = 1)::BIGINT AS n_hapax
FROM fc GROUP BY file_id
"""

TOP_WORDS_PER_GENRE_SQL = _FILE_COUNTS_SQL + """,
g AS (
  SELECT file_id, genre FROM (
    SELECT file_id, genre, row_number() OVER (PARTITION BY file_id ORDER BY labelled_at DESC, genre) AS r
    FROM doc_labels WHERE genre IS NOT NULL) WHERE r = 1),
gc AS (SELECT g.genre, fc.word, sum(fc.n)::BIGINT AS n FROM fc JOIN g USING (file_id) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n DESC, word) AS rank FROM gc)
SELECT genre, rank::INT AS rank, word, n FROM r WHERE rank <= 20
"""

_DAILY_SQL = CORPUS_SQL + """,
dc AS (
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*)::BIGINT AS n
  FROM words GROUP BY ALL)
"""

DAILY_WORD_COUNTS_SQL = _DAILY_SQL + "SELECT day, word, n FROM dc"

NEW_WORDS_BY_DAY_SQL = _DAILY_SQL + """
SELECT word, min(day) AS first_day, arg_min(n, day) AS n_first_day FROM dc GROUP BY word
"""

WORD_RANK_SHIFT_SQL = _DAILY_SQL + """,
p AS (
  SELECT CASE WHEN day BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' THEN 'q1'
              WHEN day BETWEEN DATE '2026-04-01' AND DATE '2026-06-30' THEN 'q2' END AS period,
         word, n FROM dc),
pc AS (SELECT period, word, sum(n)::BIGINT AS n FROM p WHERE period IS NOT NULL GROUP BY ALL),
pr AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY n DESC, word)::BIGINT AS rank FROM pc),
q1 AS (SELECT word, rank AS rank_q1, n AS n_q1 FROM pr WHERE period = 'q1'),
q2 AS (SELECT word, rank AS rank_q2, n AS n_q2 FROM pr WHERE period = 'q2')
SELECT word, rank_q1, n_q1, rank_q2, n_q2 FROM q1 FULL OUTER JOIN q2 USING (word)
WHERE rank_q1 <= 100 OR rank_q2 <= 100
"""

HAPAX_WORDS_SQL = CORPUS_SQL + """
SELECT word, min(file_id) AS file_id, min(line_idx) AS line_idx FROM words GROUP BY word HAVING count(*) = 1
"""

WORD_LENGTH_HISTOGRAM_SQL = CORPUS_SQL + """
SELECT length(word)::INT AS length, count(*)::BIGINT AS n_tokens, count(DISTINCT word)::BIGINT AS n_words
FROM words GROUP BY 1
"""

CHARACTER_FREQUENCY_SQL = CORPUS_SQL + """
SELECT ch, count(*)::BIGINT AS n FROM (SELECT unnest(string_split(word, '')) AS ch FROM words) GROUP BY ch
"""

ZIPF_EXPONENT_SQL = CORPUS_SQL + """,
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word),
r AS (SELECT ln(row_number() OVER (ORDER BY n DESC, word)) AS x, ln(n) AS y FROM counts)
SELECT count(*)::BIGINT AS n_words, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2 FROM r
"""

STOPWORD_SHARE_PER_FILE_SQL = CORPUS_SQL + r""",
lists AS (
  SELECT DISTINCT list_name, w AS word FROM (
    SELECT list_name, lower(regexp_replace(word, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g')) AS w
    FROM stop_lists) WHERE w IS NOT NULL AND w <> ''),
toks AS (SELECT file_id, unnest(toks) AS word FROM tokens),
files AS (SELECT DISTINCT file_id FROM lines),
ntok AS (SELECT f.file_id, count(t.word)::BIGINT AS n_tokens FROM files f LEFT JOIN toks t USING (file_id) GROUP BY 1),
names AS (SELECT DISTINCT list_name FROM lists),
hits AS (SELECT t.file_id, l.list_name, count(*)::BIGINT AS n_stop FROM toks t JOIN lists l USING (word) GROUP BY ALL)
SELECT n.file_id, m.list_name, n.n_tokens, coalesce(h.n_stop, 0)::BIGINT AS n_stop,
       CASE WHEN n.n_tokens > 0 THEN coalesce(h.n_stop, 0) / n.n_tokens END AS share
FROM ntok n CROSS JOIN names m LEFT JOIN hits h ON h.file_id = n.file_id AND h.list_name = m.list_name
"""

TOP_WORDS_PER_FILE_LANGUAGE_SQL = CORPUS_SQL + r""",
lists(list_name, lang) AS (VALUES ('english', 'en'), ('german', 'de'), ('spanish', 'es'), ('french', 'fr')),
langs AS (
  SELECT file_id, lower(regexp_replace(lang, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g')) AS lang
  FROM text_files),
own AS (
  SELECT lang, lower(regexp_replace(word, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g')) AS word
  FROM stop_lists JOIN lists USING (list_name)),
c AS (
  SELECT lang, word, count(*)::BIGINT AS n
  FROM (SELECT file_id, unnest(toks) AS word FROM tokens) JOIN langs USING (file_id)
  WHERE lang IN (SELECT lang FROM lists) GROUP BY lang, word),
r AS (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS rank
  FROM c ANTI JOIN own USING (lang, word))
SELECT lang, rank::INT AS rank, word, n FROM r WHERE rank <= 20
"""
