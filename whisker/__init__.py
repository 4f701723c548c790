"""whisker: image-corpus curation, HOG featurization, linear-SVM training and
sliding-window face detection, expressed as Spark DataFrame jobs.

Every public operator takes and returns DataFrames. Geometry, parsing, joins,
aggregations and metrics are Spark column expressions; only pixel kernels and
wide matrix products run in Python, on Arrow batches inside Spark tasks.
"""

__version__ = "0.1.0"
