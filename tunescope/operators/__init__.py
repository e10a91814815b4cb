"""DataFrame -> DataFrame operators: cleaning, features, selection, profiling, statistics,
pivots, distributed exact quantiles, global ordering, search and selection counting, and
joins against small keyed tables."""
