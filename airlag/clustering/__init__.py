"""K-means clustering, silhouette scores and PCA on standardized profiles."""
