"""Named jobs. Each takes ``(spark, data_dir, **params)``, reads the landed tables under
``data_dir`` and returns a DataFrame; jobs that publish or store also write their tables."""
