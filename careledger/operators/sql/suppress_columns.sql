SELECT nr, kurzname, name, ort, qualifikation, sollzeit, ausgeschieden FROM mitarbeiter
