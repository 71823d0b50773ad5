"""Copy tables to a data lake with their sensitive columns protected.

The packages build on each other in this order: ``functions`` (column expressions), ``operators``
(DataFrame to DataFrame), ``service``, ``sources`` and ``sinks``, then the jobs in ``plans``,
``streaming`` and ``audits``. ``queries`` applies them to the profile data set.
"""

import sys

from pyspark import cloudpickle

from lakeveil.functions.secret import Secret
from lakeveil.operators.checkpoints import temporary_scratch
from lakeveil.operators.protect import (
    DigitEncryptor,
    Encryptor,
    Tokenizer,
    preview,
    protect_rows,
)
from lakeveil.plans.copy import copy_rows, copy_table
from lakeveil.plans.data_keys import DataKeys, copy_under_data_keys
from lakeveil.plans.rotation import Keyring
from lakeveil.plans.undo import undo_refresh, withdraw_run
from lakeveil.service.client import RetryPolicy, ServiceClient
from lakeveil.service.dictionary import AnswerMemory, DistinctValueProtector
from lakeveil.service.order import OrderCheck
from lakeveil.service.protector import ServiceProtector
from lakeveil.sinks.catalog import TableName
from lakeveil.sinks.formats import Parquet, PlainDelimited, QuotedCsv
from lakeveil.sinks.snapshots import read_run, read_whole_runs
from lakeveil.sinks.target import Target
from lakeveil.sinks.versioned import VersionedTable
from lakeveil.sources.catalog import CatalogSource
from lakeveil.sources.csv import CsvSource

__all__ = [
    "AnswerMemory",
    "CatalogSource",
    "CsvSource",
    "DataKeys",
    "DigitEncryptor",
    "DistinctValueProtector",
    "Encryptor",
    "Keyring",
    "OrderCheck",
    "Parquet",
    "PlainDelimited",
    "QuotedCsv",
    "RetryPolicy",
    "Secret",
    "ServiceClient",
    "ServiceProtector",
    "TableName",
    "Target",
    "Tokenizer",
    "VersionedTable",
    "copy_rows",
    "copy_table",
    "copy_under_data_keys",
    "preview",
    "protect_rows",
    "read_run",
    "read_whole_runs",
    "temporary_scratch",
    "undo_refresh",
    "withdraw_run",
]

# Pickle by value so that the few helpers that run in Python workers are serialized with their
# tasks. The package then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
