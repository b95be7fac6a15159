"""tributary: stream analytics and recommendations as Spark DataFrame jobs.

Subpackages:
  functions  column expressions (lenient casts, segments, text, times, codecs)
  sources    fixed-schema readers for tables, file drops, topics and tables polled for changes
  operators  DataFrame-to-DataFrame transforms that work on batch and streaming input
  streaming  exactly-once runners and sinks for Structured Streaming queries
  plans      the named jobs, each taking the folder that holds its input tables
             (spend, crime, words, posts, commands, products, purchases,
             purchase_feed, movies; live wires the streaming ones to a broker
             and a database)

``python -m tributary JOB FOLDER OUTPUT`` runs one job (see ``tributary.cli``).
"""
