"""feedrank: top-k recommendation from implicit feedback, as Spark DataFrame jobs.

The library turns a raw play log (one row per listen, click or purchase) into
reproducible train / validation / test tables, ranks items for every user with
damped popularity, implicit ALS or WARP matrix factorization, and scores the
lists with MAP, precision and NDCG at k.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans the whole job.

Subpackages:

- ``sources``   readers and writers of the log, split, catalog and factor tables
- ``functions`` column expressions shared by operators (hash sampling, ranking gains)
- ``operators`` the building blocks: support filtering, counting, sampling,
  dictionaries, popularity, ranking metrics, factor scoring, model fitting
- ``plans``     whole jobs composed from operators (preparation, tuning, evaluation)
- ``streaming`` incremental ingestion and count maintenance with Structured Streaming
- ``jobs``      the jobs bound to a folder that holds the standard tables
"""

__version__ = "0.1.0"
