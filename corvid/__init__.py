"""Spark-native analytics jobs built from DataFrame operators."""
