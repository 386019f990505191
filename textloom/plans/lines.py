"""Line-level jobs: ingesting raw rows, cleaning, numbering and rewriting lines.

All of them start from the lines table: each file's highest revision, rows
delivered twice counted once, each stored row cut into physical lines and
numbered ``line_idx`` 0..n-1 in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions import text as T
from textloom.operators import lines as L
from textloom.plans.corpus import CORPUS_SQL, Corpus
from textloom.sources.tables import FILE_LINES, read_table


def ingest_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, line``: the clean lines table, written and read back."""
    corpus = Corpus(spark, data_dir)
    rows = spark.read.schema(FILE_LINES).parquet(f"{data_dir}/file_lines.parquet")
    lines = L.ingest_lines(rows)
    return corpus.save(lines, "lines", order=["file_id", "line_idx"])


def split_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, revision, line_pos, piece_idx, line`` for every revision's rows."""
    rows = L.distinct_deliveries(read_table(spark, data_dir, "file_lines"))
    return L.physical_pieces(rows).select("file_id", "revision", "line_pos", "piece_idx", "line")


def lowercase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, lower``: every line in Unicode full lowercase."""
    return Corpus(spark, data_dir).lines().select("file_id", "line_idx", T.lowercase("line").alias("lower"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, tokens``: white-space tokens of every line, case kept."""
    return Corpus(spark, data_dir).lines().select("file_id", "line_idx", T.tokenize("line").alias("tokens"))


def explode_space_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, piece_idx, piece``: lowercased lines cut at every U+0020."""
    lines = Corpus(spark, data_dir).lines()
    return lines.select(
        "file_id", "line_idx",
        F.posexplode(F.split(T.lowercase("line"), " ", -1)).alias("piece_idx", "piece"),
    ).withColumn("piece_idx", F.col("piece_idx").cast("int"))


def remove_stopwords(spark: SparkSession, data_dir: str, stop_list: str = "english") -> DataFrame:
    """``file_id, line_idx, clean``: lowercased tokens without stop words, per line."""
    corpus = Corpus(spark, data_dir, stop_list)
    return corpus.lines().select("file_id", "line_idx",
                                 T.clean_tokens("line", corpus.stopwords).alias("clean"))


def drop_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, line``: lines that keep a token after stop-word removal."""
    corpus = Corpus(spark, data_dir)
    lines = corpus.lines()
    return lines.where(F.size(T.clean_tokens("line", corpus.stopwords)) > 0)


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, text``: tokens joined by single spaces."""
    lines = Corpus(spark, data_dir).lines()
    return lines.select("file_id", "line_idx", T.join_tokens(T.tokenize("line")).alias("text"))


def drop_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, rest``: clean tokens after the first, per surviving line."""
    corpus = Corpus(spark, data_dir)
    clean = corpus.lines().select("file_id", "line_idx",
                                  T.clean_tokens("line", corpus.stopwords).alias("clean"))
    return clean.where(F.size("clean") > 0).select(
        "file_id", "line_idx", T.drop_first_token("clean").alias("rest"))


def strip_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, words``: each token without non-word characters."""
    lines = Corpus(spark, data_dir).lines()
    return lines.select("file_id", "line_idx", T.strip_nonword(T.tokenize("line")).alias("words"))


def keep_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, tokens``: tokens that start with a word character."""
    lines = Corpus(spark, data_dir).lines()
    return lines.select("file_id", "line_idx", T.keep_word_tokens(T.tokenize("line")).alias("tokens"))


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, word_idx, word``: punctuation-free words, case kept."""
    lines = Corpus(spark, data_dir).lines()
    words = F.filter(T.strip_nonword(T.tokenize("line")), lambda w: w != "")
    return lines.select("file_id", "line_idx", F.posexplode(words).alias("word_idx", "word")).withColumn(
        "word_idx", F.col("word_idx").cast("int"))


def detect_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, tok_idx, token, is_marker`` for every token."""
    lines = Corpus(spark, data_dir).lines()
    tokens = lines.select("file_id", "line_idx", F.posexplode(T.tokenize("line")).alias("tok_idx", "token"))
    return tokens.select("file_id", "line_idx", F.col("tok_idx").cast("int"), "token",
                         T.is_marker("token").alias("is_marker"))


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_id, line_idx, line_no``: surviving lines numbered from 0 per file."""
    corpus = Corpus(spark, data_dir)
    return corpus.surviving_lines().select("file_id", "line_idx", "line_no")


def clean_text_frame(corpus: Corpus, labelled_only: bool = False, strip_label: bool = False,
                     append_number: bool = False) -> DataFrame:
    """``file_id, line_no, text`` of surviving lines, optionally label-stripped or numbered."""
    lines = corpus.surviving_lines(labelled_only=labelled_only)
    tokens = T.drop_first_token("clean") if strip_label else F.col("clean")
    text = T.join_tokens(tokens)
    if append_number:
        text = T.append_line_number(text, "line_no")
    return lines.select("file_id", "line_no", text.alias("text"))


def _write_and_read_back(corpus: Corpus, frame: DataFrame, name: str) -> DataFrame:
    from textloom.sources.textfiles import read_text_outputs, write_text_per_file

    path = corpus.new_dir(name)
    write_text_per_file(frame, path, order="line_no", text="text")
    back = read_text_outputs(corpus.spark, path)
    return back.select("file_id", F.col("line_idx").alias("line_no"), F.col("line").alias("text"))


def write_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file's clean text (one output per file) and return what was written."""
    corpus = Corpus(spark, data_dir)
    return _write_and_read_back(corpus, clean_text_frame(corpus), "clean_text")


def write_numbered_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean text with each line's number appended; return what was written."""
    corpus = Corpus(spark, data_dir)
    return _write_and_read_back(corpus, clean_text_frame(corpus, append_number=True), "numbered_text")


def write_label_stripped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled files' clean text without each line's first token."""
    corpus = Corpus(spark, data_dir)
    frame = clean_text_frame(corpus, labelled_only=True, strip_label=True)
    return _write_and_read_back(corpus, frame, "label_stripped_text")


def write_lines_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines table as one text output per file, twice, and read it back."""
    from textloom.sources.textfiles import read_text_outputs, write_text_per_file

    corpus = Corpus(spark, data_dir)
    lines = corpus.save(corpus.lines(), "lines")
    path = corpus.new_dir("lines_text")
    write_text_per_file(lines, path, order="line_idx", text="line")
    write_text_per_file(lines, path, order="line_idx", text="line")
    return read_text_outputs(spark, path)


def read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file's lines as a UTF-8 text file named by its id and read the folder back."""
    from textloom.sources.textfiles import read_text_folder, write_text_files

    corpus = Corpus(spark, data_dir)
    path = corpus.new_dir("text_files")
    write_text_files(corpus.lines(), path)
    return read_text_folder(spark, path)


# Reference SQL (DuckDB) for the jobs above, over the corpus WITH-list.
LINES_SQL = CORPUS_SQL + "SELECT file_id, line_idx, line FROM lines"

NUMBER_LINES_SQL = CORPUS_SQL + "SELECT file_id, line_idx, line_no FROM surviving"

REMOVE_STOPWORDS_SQL = CORPUS_SQL + "SELECT file_id, line_idx, clean FROM cleaned"

CLEAN_TEXT_SQL = CORPUS_SQL + "SELECT file_id, line_no, array_to_string(clean, ' ') AS text FROM surviving"

NUMBERED_CLEAN_TEXT_SQL = CORPUS_SQL + (
    "SELECT file_id, line_no, array_to_string(clean, ' ') || ' ' || line_no::VARCHAR AS text FROM surviving")

LABEL_STRIPPED_TEXT_SQL = CORPUS_SQL + (
    "SELECT file_id, line_no, coalesce(array_to_string(clean[2:], ' '), '') AS text FROM surviving "
    "WHERE file_id IN (SELECT file_id FROM labelled)")

DROP_EMPTY_LINES_SQL = CORPUS_SQL + "SELECT file_id, line_idx, line FROM surviving"

DROP_FIRST_TOKEN_SQL = CORPUS_SQL + "SELECT file_id, line_idx, clean[2:] AS rest FROM surviving"

TOKENIZE_LINES_SQL = CORPUS_SQL + (
    "SELECT file_id, line_idx, regexp_extract_all(line, '[^\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]+') AS tokens FROM lines")

NORMALIZE_WHITESPACE_SQL = CORPUS_SQL + (
    "SELECT file_id, line_idx, array_to_string(regexp_extract_all(line, "
    "'[^\\s\\p{Z}\\x0B\\x1C-\\x1F\\x85]+'), ' ') AS text FROM lines")

SPLIT_LINE_BREAKS_SQL = CORPUS_SQL.replace(
    "JOIN latest USING (file_id, revision) WHERE d.line IS NOT NULL",
    "WHERE d.line IS NOT NULL") .replace(
    "SELECT file_id, line_pos, loaded_at, unnest(range(len(p)))",
    "SELECT file_id, revision, line_pos, loaded_at, unnest(range(len(p)))") + (
    "SELECT file_id, revision, line_pos, piece_idx::INT AS piece_idx, line FROM pieces")

EXTRACT_WORDS_SQL = CORPUS_SQL + r""",
stripped AS (
  SELECT file_id, line_idx, list_filter(list_transform(
           regexp_extract_all(line, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+'),
           lambda t: regexp_replace(t, '[^\p{L}\p{N}_]+', '', 'g')), lambda w: w <> '') AS ws
  FROM lines)
SELECT file_id, line_idx, unnest(range(len(ws)))::INT AS word_idx, unnest(ws) AS word FROM stripped
"""

DETECT_MARKERS_SQL = CORPUS_SQL + r""",
toks AS (
  SELECT file_id, line_idx, regexp_extract_all(line, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+') AS ts FROM lines),
flat AS (SELECT file_id, line_idx, unnest(range(len(ts)))::INT AS tok_idx, unnest(ts) AS token FROM toks)
SELECT file_id, line_idx, tok_idx, token, regexp_full_match(token, '\p{Nd}+') AS is_marker FROM flat
"""

LOWERCASE_LINES_SQL = CORPUS_SQL + "SELECT file_id, line_idx, lower_line AS lower FROM lowered"

EXPLODE_SPACE_PIECES_SQL = CORPUS_SQL + """,
sp AS (SELECT file_id, line_idx, string_split(lower_line, ' ') AS ps FROM lowered)
SELECT file_id, line_idx, unnest(range(len(ps)))::INT AS piece_idx, unnest(ps) AS piece FROM sp
"""

STRIP_NONWORD_SQL = CORPUS_SQL + r"""
SELECT file_id, line_idx, list_transform(regexp_extract_all(line, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+'),
         lambda t: regexp_replace(t, '[^\p{L}\p{N}_]+', '', 'g')) AS words FROM lines
"""

KEEP_WORD_TOKENS_SQL = CORPUS_SQL + r"""
SELECT file_id, line_idx, list_filter(regexp_extract_all(line, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+'),
         lambda t: regexp_matches(t, '^[\p{L}\p{N}_]')) AS tokens FROM lines
"""
