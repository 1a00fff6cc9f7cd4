"""Column-level helpers: every function takes and returns ``Column``s and
compiles to built-in Spark expressions (no Python UDFs)."""

from claimforge.functions.core import *
from claimforge.functions.codes import *
