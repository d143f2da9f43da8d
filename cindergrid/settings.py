"""Size thresholds that can be overridden through the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size above which a job switches execution strategy."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum in-memory size in bytes for broadcasting a join side; larger sides are shuffled.
BROADCAST_BYTES = SizeThreshold("spark.cindergrid.broadcastBytes", 128 * 1024**2)

# Maximum input size in bytes for partitioning by key alone; above it, skewed keys are split.
SMALL_INPUT_BYTES = SizeThreshold("spark.cindergrid.smallInputBytes", 32 * 1024**2)

# Maximum rows per key, or edges per graph, in a single task; larger inputs are split or merged first.
TASK_ROWS = SizeThreshold("spark.cindergrid.taskRows", 250_000)

# Maximum points per grid cell before a proximity search subdivides it.
CELL_POINTS = SizeThreshold("spark.cindergrid.cellPoints", 100_000)

# Maximum input bytes per streaming micro-batch; a batch always includes at least one file.
BATCH_BYTES = SizeThreshold("spark.cindergrid.batchBytes", 256 * 1024**3)

# Number of batches a stream's ledger stores separately before compaction; fixed when the stream first starts.
LEDGER_BATCHES = SizeThreshold("spark.cindergrid.ledgerBatches", 16)
