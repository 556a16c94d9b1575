"""Hospital supply catalog and charge reporting on Spark.

The package turns a materials-management extract (items, vendors, packaging,
charge codes, stocked locations, shelf bins and issue-unit cost) into item and
location catalogs, monthly charge reports, cleaned billing extracts and a
tab-delimited supply feed, plus data-quality and stock analytics over the same
tables. Every job is a composition of DataFrame transformations; nothing is
collected to the Python driver.
"""

from supplycat.scope import Scope
from supplycat.sources.tables import Catalog, load_catalog

__all__ = ["Catalog", "Scope", "load_catalog"]
