"""Process all available data from a folder's streaming sources and return the resulting tables."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from cricflow.models.queries import load_or_warn
from cricflow.models.registry import WIN_MODEL
from cricflow.plans.tables import Tables
from cricflow.session import new_scratch_path
from cricflow.sources.feed import file_stream
from cricflow.sources.store import TableStore
from cricflow.streaming import balls
from cricflow.streaming.messages import BallIngest, FeedRate, LiveBoard
from cricflow.streaming.updates import UpdateIngest
