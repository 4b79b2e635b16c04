"""Table operations the reports are built from: the priced-sales joins,
category membership, complete cross-tabs, leaders per group and top-k."""
