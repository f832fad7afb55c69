{{query:load_panel}}
