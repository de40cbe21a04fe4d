"""cohortlens: Spark-native analytics for patient event data.

DataFrame-in, DataFrame-out operators for cohort statistics, index dates and
observation windows, rule-based phenotyping, sparse feature and visit-sequence
construction, distributed classification and clustering, and model evaluation.
"""

__version__ = "0.1.0"
