"""Row-level expression builders that return Spark SQL strings for ``selectExpr``, ``where`` and ``expr``."""
