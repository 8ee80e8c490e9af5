SELECT customer_id, cluster_id, cluster_size FROM customer_clusters
