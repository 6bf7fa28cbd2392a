"""Operators for preparing text corpora that train language models.

Each module holds one operator on DataFrames of documents (an id column and a
text column, names are parameters); ``reports`` applies them to the tables of
a corpus folder.  Shared rules:

* Extra columns are ignored, whatever their names; operators that filter a
  table hand all its columns on.
* A null text counts as empty.  An empty table gives an empty result.
* Python runs over Arrow batches inside Spark tasks, in slices of bounded
  size, so memory does not follow the length of a partition.
* Tables needed more than once are written below ``spark.checkpoint.dir`` and
  read again, so a lost executor costs one task, not the job.
"""
