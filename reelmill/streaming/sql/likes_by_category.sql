{{plans/likes_by_category_per_like}}
