"""Item-to-item co-occurrence recommendations on Apache Spark.

The library builds an item co-occurrence matrix from ``(user_id, item_id, rating)`` rows,
multiplies it by each user's rating vector, and picks one new item to try and one previously
rated item to buy again. The entry points are :func:`pairpick.plans.recommend.recommend` for
tables and :func:`pairpick.plans.file_run.run_files` for text files.
"""
