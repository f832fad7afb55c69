{{query:scan_observations}}
