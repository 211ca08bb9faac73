"""Domain jobs. Each public ``*_job`` function takes ``(spark, root)``, where
``root`` is the folder holding the landed tables, and returns a DataFrame;
the other functions are the DataFrame-to-DataFrame steps they compose."""
