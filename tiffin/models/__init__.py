"""Machine learning jobs. Each trains a model on historical data, saves it, and scores with the saved model.

Models, results and a single-row `quality` table are written under `location`, or to a new directory under
`spark.checkpoint.dir`. Rows at or after `split` are held out of training and used for evaluation.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.tables import write_table

DEFAULT_SPLIT = datetime(2024, 4, 1)

log = logging.getLogger(__name__)


def report_quality(metrics: DataFrame, output_dir: str) -> None:
    """Write and log a single row of evaluation metrics."""
    metrics_row = write_table(metrics, f"{output_dir}/quality").first()
    log.info("Quality of the model in %s: %s", output_dir, metrics_row.asDict())
