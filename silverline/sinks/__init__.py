"""Writers: partitioned appends, partition replacement, snapshots, catalog tables."""
