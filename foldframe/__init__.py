"""foldframe: relational feature engineering and imbalanced binary classification on Spark.

Turns a hierarchy of related tables (applicants, their credits and earlier loans, and the monthly
histories of those) into one model-ready row per applicant through one-hot encoding, rule-driven
multi-level aggregation, left joins and imputation; then rebalances the classes, trains a
boosted-tree classifier with MLlib and reports hold-out quality.
"""
