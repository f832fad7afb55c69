{{query:skip_zeros}}
