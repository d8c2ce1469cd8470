"""Jobs over a folder of table exports: each takes ``(spark, root)``.

``root`` holds one Parquet export per table (``campaign_view.parquet``,
``participant.parquet`` and so on).  Parameters such as the report day have
defaults: the day the daily job was built around, 2025-02-01.
"""
