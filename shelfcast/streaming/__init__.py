"""Structured Streaming jobs that incrementally update stored tables.

Sales can arrive months late, so no watermark could safely finalize a key. The jobs therefore keep
no state in Spark: each micro-batch is reduced and merged into the affected partitions of a stored
table. Results do not depend on batch sizes, arrival order or restarts.
"""

from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.sales import (
    CleanSalesStream,
    ItemPriceStream,
    MonthlySalesStream,
)
from shelfcast.streaming.uploads import UploadGateStream

__all__ = [
    "CleanSalesStream",
    "ItemPriceStream",
    "MonthlySalesStream",
    "StreamJob",
    "UploadGateStream",
]
