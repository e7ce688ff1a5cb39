"""The analyses: retail orders, review text mining, grocery segmentation, league panel, web tables.

Each public function takes ``(spark, data_dir, **params)``, reads the raw tables it needs
from ``data_dir`` and returns a lazy DataFrame. The DataFrame-level building blocks they
compose are public too, so the same logic runs on any frame with the same columns.
"""
