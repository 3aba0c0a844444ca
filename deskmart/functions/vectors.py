"""Validation of embedding columns."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, coalesce, lit, size

# Embedding dimension of the default sentence model.
DIMENSION = 384


def is_valid_vector(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Check whether a vector has exactly ``dimension`` elements, all finite and non-null.

    NaN sorts above every other float, so ``array_max`` detects it, and ``array_contains`` propagates null
    elements. Unlike ``forall``, both support whole-stage codegen.
    """
    all_finite = (array_max(vector) < math.inf) & ~array_contains(
        vector, lit(-math.inf).cast("float")
    )
    return coalesce((size(vector) == dimension) & all_finite, lit(False))
