"""lumenlake: smart-meter lakehouse and document retrieval as Spark jobs.

Two families of work share one Spark session:

* readings: validate raw meter records, dead-letter the rejects, publish and
  replay keyed JSON messages, refine Bronze, Silver and Gold tables with schema
  enforcement, deduplication and upserts, and gate publication on data quality;
* retrieval: split document files into pages and chunks, build a lexical (BM25)
  index and a vector store, and answer whole tables of questions with dense and
  lexical search, rank fusion, reranking and page-cited answers.

Every operator takes and returns DataFrames; the ``plans`` package wires them
into jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs defined here then run on executors whether or not the package
    is installed there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
