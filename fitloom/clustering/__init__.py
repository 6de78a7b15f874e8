"""Clustering algorithms: k-means, mean shift, DBSCAN and Ward linkage."""
