"""Spark ML jobs: heart-rate imputation and finish-time prediction."""
