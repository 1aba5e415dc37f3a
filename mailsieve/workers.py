"""Ship executor-side Python code with the task instead of relying on an installed package.

Modules whose functions run inside Arrow or pandas UDFs register themselves
here.  cloudpickle then serialises those functions by value, so Python
workers on any executor can run them even when mailsieve is not installed
there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
