"""The named jobs; each takes a SparkSession and the folder holding its tables."""
