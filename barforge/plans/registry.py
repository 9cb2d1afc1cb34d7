"""Which released reversal classifier serves each symbol: every release is tested on held-out windows.

A release is a linear model on a whole window: six weights per bar, oldest bar
first, and a bias.  Bars travel to Python in blocks with the bars before them
and meet the weights there, so windows are never stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.indicators import taker_ratio, with_series_volume
from barforge.operators.labels import label_reversals, with_peaks
from barforge.operators.series import BLOCK, CORE, with_halo
from barforge.plans.features import HOLDOUT_TRAIN, numbered_bars
from barforge.session import expanding, job_folder, materialize, write_table
from barforge.sources.tables import read_table

CHANNELS = ("open", "high", "low", "close", "volume", "taker_ratio")
# Models that meet a block of bars at once; a symbol with more of them sends its bars several times.
MODELS_PER_TASK = 64
SCORES_SCHEMA = "run_id long, symbol string, label long, prob double"
