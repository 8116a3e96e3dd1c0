SELECT id, kas_ik, if(kas_ik = '', pseudonym(name, 'UTF-8'), name) AS name FROM rechnung
