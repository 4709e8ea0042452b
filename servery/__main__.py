from servery.cli import main

main()
