"""Shared inputs of the jobs: the corpus tables of one data folder.

``Corpus`` reads the tables lazily and builds the derived frames the jobs
share (current rows, the lines table, clean words).  Nothing is computed
until a job runs an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import lowercase, tokenize
from textloom.operators import lines as L
from textloom.session import new_work_dir
from textloom.sources.stopwords import load_stopwords
from textloom.sources.tables import file_layouts, labelled_file_ids, read_table, write_table


class Corpus:
    """The corpus tables under ``data_dir`` and frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, stop_list: str = "english"):
        self.spark = spark
        self.data_dir = data_dir
        self.stop_list = stop_list

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def stopwords(self) -> list[str]:
        return load_stopwords(self.spark, self.data_dir, self.stop_list)

    @property
    def rows(self) -> DataFrame:
        """Raw ``file_lines`` as delivered."""
        return self.table("file_lines")

    def current_rows(self) -> DataFrame:
        """Distinct rows of the current revision of each file."""
        return L.current_rows(self.rows)

    def layout_rows(self, labelled_only: bool) -> DataFrame:
        """Raw rows of all files, or of the labelled ones."""
        return L.chosen_rows(self.rows, self.labelled_ids()) if labelled_only else self.rows

    def lines(self, keep=(), labelled_only: bool = False) -> DataFrame:
        """The lines table: ``file_id, line_idx, line``."""
        return L.ingest_lines(self.layout_rows(labelled_only), keep=keep)

    def clean_lines(self, keep=(), labelled_only: bool = False) -> DataFrame:
        """Lines with ``clean`` tokens and ``line_no`` (null unless surviving)."""
        return L.ingest_lines(self.layout_rows(labelled_only), stopwords=self.stopwords, keep=keep)

    def surviving_lines(self, keep=(), labelled_only: bool = False) -> DataFrame:
        """``file_id, line_idx, line, clean, line_no`` of surviving lines only."""
        return self.clean_lines(keep, labelled_only).where(F.col("line_no").isNotNull())

    def clean_words(self, keep=("file_id",)) -> DataFrame:
        """One row per clean token of the current text: ``*keep, word``.

        Line breaks are white space, so the tokens of a stored row are those
        of its physical lines; no numbering is needed for counting.  The
        stop-word test runs on exploded rows, where it is a hash-set lookup.
        """
        words = self.current_rows().where(F.col("line").isNotNull()).select(
            *keep, F.explode(tokenize(lowercase("line"))).alias("word"))
        stop = self.stopwords
        return words.where(~F.col("word").isin(stop)) if stop else words

    def clean_pieces(self, keep=("file_id",)) -> DataFrame:
        """Clean tokens of every physical line, unnumbered: ``*keep, clean``."""
        from textloom.functions.text import clean_tokens

        pieces = L.physical_pieces(self.current_rows(), keep=["loaded_at"])
        return pieces.select(*keep, clean_tokens("line", self.stopwords).alias("clean"))

    def layouts(self) -> DataFrame:
        return file_layouts(self.spark, self.data_dir)

    def labelled_ids(self) -> DataFrame:
        return labelled_file_ids(self.spark, self.data_dir)

    def new_dir(self, name: str) -> str:
        return new_work_dir(self.spark, name)

    def save(self, df: DataFrame, name: str, order=None, partition_by=None) -> DataFrame:
        """Write ``df`` as a Parquet table under a new work folder and read it back."""
        return write_table(df, self.new_dir(name), order=order, partition_by=partition_by)


# SQL (DuckDB dialect) stating what the lines table and the clean tokens are,
# over tables registered under their own names.  Jobs' reference queries
# start with this WITH-list and add their own final SELECT.
CORPUS_SQL = r"""
WITH stop AS (
  SELECT coalesce(list(DISTINCT w), []::VARCHAR[]) AS words FROM (
    SELECT lower(regexp_replace(word, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g')) AS w
    FROM stop_lists WHERE list_name = 'english') WHERE w IS NOT NULL AND w <> ''),
deliveries AS (
  SELECT file_id, revision, line_pos, min(line) AS line, min(loaded_at) AS loaded_at
  FROM file_lines GROUP BY file_id, revision, line_pos),
latest AS (SELECT file_id, max(revision) AS revision FROM file_lines GROUP BY file_id),
cur AS (
  SELECT d.* FROM deliveries d JOIN latest USING (file_id, revision) WHERE d.line IS NOT NULL),
pieces AS (
  SELECT file_id, line_pos, loaded_at, unnest(range(len(p))) AS piece_idx, unnest(p) AS line
  FROM (SELECT *, regexp_split_to_array(regexp_replace(line, '(?:\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS p FROM cur)),
lines AS (
  SELECT file_id,
         (row_number() OVER (PARTITION BY file_id ORDER BY line_pos, piece_idx) - 1)::BIGINT AS line_idx,
         line, loaded_at
  FROM pieces),
lowered AS (
  SELECT *, lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS lower_line
  FROM lines),
tokens AS (
  SELECT *, regexp_extract_all(lower_line, '[^\s\p{Z}\x0B\x1C-\x1F\x85]+') AS toks FROM lowered),
cleaned AS (
  SELECT file_id, line_idx, line, loaded_at,
         list_filter(toks, lambda t: NOT list_contains(stop.words, t)) AS clean
  FROM tokens, stop),
surviving AS (
  SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY line_idx) - 1)::BIGINT AS line_no
  FROM cleaned WHERE len(clean) > 0),
words AS (
  SELECT file_id, line_idx, line_no, loaded_at,
         unnest(range(len(clean)))::INT AS tok_idx, unnest(clean) AS word
  FROM surviving),
labelled AS (
  SELECT file_id FROM text_files
  WHERE lower(regexp_replace(layout, '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g')) = 'labelled')
"""
