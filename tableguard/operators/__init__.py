"""Operators: DataFrame transforms over scripts, commits, audit rows, manifests and listings."""
