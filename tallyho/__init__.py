"""tallyho: Spark-native jobs for text, game-event logs, auctions and external programs.

Every public function takes and returns Spark DataFrames (or writes them), so the
same code runs on a laptop ``local[*]`` session and on a large cluster. Column
expressions come from ``pyspark.sql.functions``; Python runs inside tasks only
where an operation is sequential by nature (auction books with withdrawals,
external programs, streaming state).
"""

__version__ = "0.1.0"
