"""Spark MLlib models. The train/test split is by subject, so metrics are measured on unseen subjects."""
