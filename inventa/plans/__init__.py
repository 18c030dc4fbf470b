"""Jobs: each module holds DataFrame transformations and ``*_job(spark, root)``
entry points that read the landed tables below ``root``."""
