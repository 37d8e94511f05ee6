"""Maintenance jobs over a data directory's tables, each using a model in the scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pairpick.operators.cooccurrence import cooccurrence
from pairpick.sources.scratch import save_table, scratch_path
from pairpick.sources.tables import load_table, unpack_text_files
from pairpick.sources.text_readers import read_cooccurrence, scratch_quarantine
