{{plans/user_stats}}
