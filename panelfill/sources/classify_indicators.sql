WITH {{classes}}
SELECT indicator, class, note, in_codebook FROM classes
