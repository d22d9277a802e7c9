"""Copy, transform and verify tables of versioned key/value cells on Spark."""

import sys

from pyspark import cloudpickle

from cellferry.jobs.copy import copy_cells
from cellferry.model import ALL_VERSIONS, CELL_SCHEMA
from cellferry.plans.options import CopyOptions
from cellferry.sources.files import Location
from cellferry.sources.stores import Store
from cellferry.sources.tables import CatalogTable, CellTable, Load

__all__ = [
    "ALL_VERSIONS",
    "CELL_SCHEMA",
    "CatalogTable",
    "CellTable",
    "CopyOptions",
    "Load",
    "Location",
    "Store",
    "copy_cells",
]

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
