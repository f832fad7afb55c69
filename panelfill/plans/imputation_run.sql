{{query:publish_requests}}
