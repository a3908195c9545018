"""Input tables that arrive file by file."""

import os
import shutil

from pyspark.sql import functions as F

from airtrail.sources import tables


def split_table(spark, source_dir, target_dir, name, schema, parts):
    """Write table ``name`` as ``parts`` files in arrival order; return the file folders."""
    ranked = tables.with_arrival_rank(tables.read_table(spark, source_dir, name, schema))
    n = ranked.count()
    folders = []
    for i in range(parts):
        piece = ranked.where((F.col("arrival_rank") >= i * n // parts) & (F.col("arrival_rank") < (i + 1) * n // parts))
        folder = os.path.join(target_dir, "parts", name, f"{i:03d}")
        piece.select(*schema.fieldNames()).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def arrive_file(folder, table_dir, index):
    os.makedirs(table_dir, exist_ok=True)
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(folder, f), os.path.join(table_dir, f"part-{index:03d}.parquet"))
