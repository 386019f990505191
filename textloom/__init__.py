"""textloom: text-file analytics on Spark DataFrames.

Cleans and tokenises raw text lines, removes stop words, numbers lines,
builds inverted indexes, and computes word frequencies, rankings and related
corpus statistics.  Every operator is a DataFrame transformation made from
Spark built-in functions, so Catalyst plans it and the results do not depend
on how the data is partitioned.

Layout:
    functions/  Column -> Column expressions (tokens, case, stop words, markers)
    sources/    table readers with declared schemas, text-file readers and writers
    operators/  DataFrame -> DataFrame building blocks (lines, index, counts, ...)
    models/     Spark ML jobs (classifiers, clustering, topics, embeddings)
    streaming/  Structured Streaming jobs over an arriving line feed
    plans/      complete jobs of the form job(spark, data_dir) -> DataFrame
"""

__version__ = "0.1.0"
