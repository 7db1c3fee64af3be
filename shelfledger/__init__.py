"""Back-office data jobs for a retail franchise, built on PySpark.

`jobs` and `streaming` contain the entry points, which handle reading and writing. They are thin
wrappers around `plans`, which implements the business rules as DataFrame transformations.
"""

from shelfledger.session import build_session
from shelfledger.sources.inputs import Locations

__all__ = ["Locations", "build_session"]
